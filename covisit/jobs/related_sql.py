"""Reference SQL (DuckDB dialect) for the related-items chain.

Used by the test-suite as an independent statement of each job's result: the
pairs come from a self-join of each user's distinct items rather than from
exploding sorted baskets.  ``chain`` returns WITH-clauses over an
``interactions`` query that yields ``user_id, item_id`` (plus ``by`` columns):

    seen     distinct (by, user_id, item_id), nulls dropped
    kept     users with min..max distinct items
    totals   (by, item_a, item_b, score) with item_a < item_b
    edges    supported totals in both directions
    ranked   edges numbered by score desc, neighbor_id asc
"""

from __future__ import annotations


def chain(
    interactions: str,
    min_items: int = 2,
    max_items: int = 99,
    min_support: int = 3,
    by: tuple[str, ...] = (),
) -> str:
    b = "".join(f"{c}, " for c in by)
    sb = "".join(f"s.{c}, " for c in by)
    on_k = "".join(f" AND a.{c} = k.{c}" for c in by)
    on_b = "".join(f" AND b.{c} = a.{c}" for c in by)
    ka = "".join(f"a.{c}, " for c in by)
    part = ", ".join([*by, "item_id"])
    return f"""
WITH src AS ({interactions}),
seen AS (
  SELECT DISTINCT {b}CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS item_id
  FROM src WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
kept AS (
  SELECT {b}user_id FROM seen GROUP BY {b}user_id HAVING count(*) BETWEEN {min_items} AND {max_items}
),
totals AS (
  SELECT {ka}a.item_id AS item_a, b.item_id AS item_b, CAST(count(*) AS BIGINT) AS score
  FROM kept k
  JOIN seen a ON a.user_id = k.user_id{on_k}
  JOIN seen b ON b.user_id = a.user_id{on_b} AND a.item_id < b.item_id
  GROUP BY ALL
),
edges AS (
  SELECT {b}item_a AS item_id, item_b AS neighbor_id, score FROM totals WHERE score >= {min_support}
  UNION ALL
  SELECT {b}item_b AS item_id, item_a AS neighbor_id, score FROM totals WHERE score >= {min_support}
),
ranked AS (
  SELECT {b}item_id, neighbor_id, score,
    CAST(row_number() OVER (PARTITION BY {part} ORDER BY score DESC, neighbor_id) AS INTEGER) AS "rank"
  FROM edges
)"""


def top_k(interactions: str, k: int = 100, **kw) -> str:
    """``item_id, neighbor_id, score, rank`` for ranks 1..k."""
    by = kw.get("by", ())
    b = "".join(f"{c}, " for c in by)
    return chain(interactions, **kw) + f'\nSELECT {b}item_id, neighbor_id, score, "rank" FROM ranked WHERE "rank" <= {k}'


def records(interactions: str, k: int = 100, prefix: str = "delivrela_", **kw) -> str:
    """``key, value`` serving records of the top-k lists."""
    by = kw.get("by", ())
    b = "".join(f"{c}, " for c in by)
    return chain(interactions, **kw) + f"""
SELECT {b}'{prefix}' || item_id AS key,
  string_agg(neighbor_id || ':' || CAST(score AS VARCHAR), ',' ORDER BY "rank") AS value
FROM ranked WHERE "rank" <= {k} GROUP BY ALL"""


# Log lines (log_day, line) parsed the way the interaction parser does.
LOG_FIELDS = """
  SELECT log_day, line, rtrim(line, chr(1)) AS body,
    CASE WHEN rtrim(line, chr(1)) = '' THEN 0 ELSE len(string_split(rtrim(line, chr(1)), chr(1))) END AS fields
  FROM view_lines"""

LOG_INTERACTIONS = f"""
  SELECT log_day, string_split(body, chr(1))[1] AS user_id, string_split(body, chr(1))[2] AS item_id
  FROM ({LOG_FIELDS}) WHERE fields = 3"""

# Pair-file lines parsed: blanks 0x00-0x20 stripped, trailing ':' dropped, three fields only.
PAIR_FIELDS = r"""
  SELECT string_split(regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ':+$', ''), ':') AS f
  FROM pair_lines"""

PAIR_EVENTS = f"""
  SELECT f[1] AS item_a, f[2] AS item_b,
    CAST(regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS BIGINT) AS weight
  FROM ({PAIR_FIELDS}) WHERE len(f) = 3"""

PAIR_TOTALS = f"""
  SELECT item_a, item_b, CAST(sum(weight) AS BIGINT) AS score FROM ({PAIR_EVENTS}) GROUP BY item_a, item_b"""

# Committed serving lines split at the first tab.
SERVED_RECORDS = """
  SELECT out_day,
    CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
    CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
  FROM served_lists"""
