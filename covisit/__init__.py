"""covisit: "people who viewed this also viewed" co-occurrence analytics on Spark.

The library turns a log of who interacted with what into per-item lists of
the items most often chosen by the same users.  Every stage is a plain
DataFrame transformation so Catalyst plans the whole job: baskets of distinct
items per user, a basket-size filter, unordered item pairs, pair totals, a
support threshold, mirroring, ranking and a top-k cut, then serving records
written to dated folders and published to an expiring key-value store.

Sub-packages:

* ``functions``  column expressions (log/pair/serving text formats, time math)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers and writers (text logs, pair files, day folders, store)
* ``plans``      end-to-end jobs composed from the operators
* ``streaming``  Structured Streaming versions of the daily jobs
* ``jobs``       ready-made jobs over a folder of Parquet tables
"""

from covisit.config import Thresholds
from covisit.plans.related import related_items, pair_totals

__version__ = "0.1.0"
