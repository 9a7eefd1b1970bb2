"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns give the base spans.  A semi-Markov conditional random field adds others,
such as phone numbers in national form.  It scores whole candidate segments rather than
single tokens, so a checksum or a digit count can speak for a span, and dynamic
programming picks the boundaries and kinds of a passage together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.shipping import ship_by_value

KINDS = ["email", "ip", "card", "phone"]
#: Tokens in a segment, forms of passages learned from, rounds of learning, and its step and decay.
LONGEST, FORMS, EPOCHS, STEP, DECAY = 24, 300, 25, 0.5, 1e-4
#: Characters on each side of an @ that the model looks at, and of a passage that it learns from.
#: They bound what the model adds; the base spans have no such limit.
AROUND_AT, EXAMPLE = 80, 200

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Where the model looks: runs of digits and what joins them, and words with an @.
PASSAGE = re.compile(r"[(+]?[0-9][0-9()+. -]*|@")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)

ship_by_value(__name__)

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the card checksum holds."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """The spans that the fixed patterns find, by start and kind.  Takes linear time."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, end := domain.end(), "email"))
        at = text.find("@", max(at + 1, end))
    for match in DOTTED.finditer(text):
        parts = [(m.start(), m.end()) for m in re.finditer("[0-9]+", match[0])] if match[0].count(".") > 2 else []
        for i in range(0, len(parts) - 3, 4):
            if all(len(n := match[0][a:b].lstrip("0")) < 4 and int(n or 0) < 256 for a, b in parts[i : i + 4]):
                spans.append((match.start() + parts[i][0], match.start() + parts[i + 3][1], "ip"))
    for match in CARD.finditer(text):
        if 14 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            spans.append((*match.span(), "card"))
    spans += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a text that may hold personal data, left to right."""
    end = 0
    for match in PASSAGE.finditer(text):
        a, b = match.span()
        if match[0] == "@":
            word = re.compile(rf"\S{{0,{AROUND_AT}}}")
            a, b = a - len(word.match(text[max(a - AROUND_AT, end) : a][::-1])[0]), word.match(text, a).end()
        elif len(_digits(match[0])) < 7:
            continue
        if a >= end:
            yield a, (end := b)


def features(text: str, a: int, b: int) -> tuple[str, ...]:
    """What speaks for or against ``text[a:b]`` being personal data, as a whole."""
    span = text[a:b]
    digits, groups = _digits(span), re.findall("[0-9]+", span)
    joints = "".join(sorted({c for c in span if not c.isalnum()}))
    edge = lambda c: "letter" if c.isalpha() else "digit" if c.isdigit() else "sign" if c in "@+-_%=/" else "open"
    sized = [min(len(g), 5) for g in groups]
    return (
        f"digits {min(len(digits), 20)}",
        f"joints {joints[:6]}",
        f"groups {sized if len(groups) < 6 else 'many'}",
        f"before {edge(text[a - 1]) if a else 'open'}",
        f"after {edge(text[b]) if b < len(text) else 'open'}",
        f"checksum {len(digits) > 13 and len(digits) < 20 and luhn(digits)}",
        f"bytes {len(groups) == 4 and joints == '.' and all(len(g) < 4 and int(g) < 256 for g in groups)}",
        f"address {bool(re.fullmatch(r'[^@ ]+@[^@ ]+[.][A-Za-z]+', span))}",
    )


def segments(text: str) -> tuple[int, list[tuple[int, int, int, int]]]:
    """How many tokens a passage has, and its candidates: first and last token, start and end."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    digits = np.concatenate([[0], np.cumsum([b - a if text[a].isdigit() else 0 for a, b in tokens])]).tolist()
    ats = np.concatenate([[0], np.cumsum([text[a] == "@" for a, _ in tokens])]).tolist()
    found = []
    for i, (a, _) in enumerate(tokens):
        if text[a].isalnum() or text[a] in "+(":
            for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1):
                if digits[j] - digits[i] > 20:
                    break
                if text[tokens[j - 1][0]].isalnum() and (digits[j] - digits[i] >= 4 or ats[j] > ats[i]):
                    found.append((i, j, a, tokens[j - 1][1]))
    return len(tokens), found


@dataclass
class Model:
    """Weights of each feature for each kind; a token outside all segments scores 0."""

    weights: dict[str, np.ndarray]
    seen: dict[tuple[str, ...], list[float]] = field(default_factory=dict)

    def scores(self, found: tuple[str, ...]) -> list[float]:
        if found not in self.seen:
            self.seen[found] = sum((self.weights[f] for f in found if f in self.weights), np.full(len(KINDS), -1.0)).tolist()
        return self.seen[found]

    def spans(self, text: str) -> list[Span]:
        """The best joint choice of segments and kinds in a passage."""
        n, candidates = segments(text)
        best, back = [0.0] * (n + 1), [None] * (n + 1)
        ending: dict[int, list] = {}
        for i, j, a, b in candidates:
            ending.setdefault(j, []).append((i, a, b))
        for j in range(1, n + 1):
            best[j] = best[j - 1]
            for i, a, b in ending.get(j, []):
                scores = self.scores(features(text, a, b))
                top = max(scores)
                if best[i] + top > best[j]:
                    best[j], back[j] = best[i] + top, (i, (a, b, KINDS[scores.index(top)]))
        spans, j = [], n
        while j:
            if back[j]:
                spans.append(back[j][1])
            j = back[j][0] if back[j] else j - 1
        return spans[::-1]


def train(examples: list[tuple[str, list[Span]]]) -> Model:
    """Maximises the likelihood of the examples' spans among all ways to segment them."""
    names: dict[str, int] = {}
    cases = []
    for text, gold in examples:
        n, found = segments(text)
        if found:
            ids = np.array([[names.setdefault(f, len(names)) for f in features(text, a, b)] for _, _, a, b in found])
            truth = np.zeros((len(found), len(KINDS)))
            for s, (_, _, a, b) in enumerate(found):
                for kind in (k for x, y, k in gold if (x, y) == (a, b)):
                    truth[s, KINDS.index(kind)] = 1
            cases.append((n, [(i, j) for i, j, _, _ in found], ids, truth))
    weights = np.zeros((len(names), len(KINDS)))
    for epoch in range(EPOCHS):
        for n, found, ids, truth in cases:
            scores = weights[ids].sum(1) - 1
            whole = np.logaddexp.reduce(scores, axis=1)
            ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = behind[n] = 0
            at = 0
            for j in range(n):  # candidates are sorted by their first token
                ahead[j + 1] = np.logaddexp(ahead[j + 1], ahead[j])
                while at < len(found) and found[at][0] == j:
                    end = found[at][1]
                    ahead[end] = np.logaddexp(ahead[end], ahead[j] + whole[at])
                    at += 1
            for i in range(n - 1, -1, -1):
                behind[i] = np.logaddexp(behind[i], behind[i + 1])
                while at and found[at - 1][0] == i:
                    at -= 1
                    behind[i] = np.logaddexp(behind[i], behind[found[at][1]] + whole[at])
            first, last = np.array(found).T
            expected = np.exp(ahead[first][:, None] + scores + behind[last][:, None] - ahead[n])
            np.add.at(weights, ids.ravel(), np.repeat(STEP / (1 + epoch / 5) * (truth - expected), ids.shape[1], axis=0))
        weights *= 1 - DECAY
    return Model({f: weights[i] for f, i in names.items()})


def learn_from(docs: DataFrame, forms: int = FORMS) -> Model:
    """A model of the ``forms`` most frequent forms of passages in ``docs``.

    The fixed patterns say what is personal data in them.  Each phone number is also learned
    without its country code, which the patterns need and people leave out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].dropna():
                for a, b in passages(text):
                    part = text[max(a - 1, 0) : b + 1][:EXAMPLE]
                    kinds = "".join(k for _, _, k in base_spans(part))
                    rows.append((re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", part)) + kinds, part))
            yield pd.DataFrame(rows, columns=["form", "part"]).groupby("form", as_index=False).agg(part=("part", "min"), n=("part", "size"))

    found = docs.select("text").mapInPandas(run, "form string, part string, n long")
    found = found.groupBy("form").agg(F.min("part").alias("part"), F.sum("n").alias("n")).orderBy(F.desc("n"), "form").limit(forms)
    examples = []
    for part in (r.part for r in found.collect()):
        gold = base_spans(part)
        examples.append((part, gold))
        for a, b, kind in gold:
            if kind == "phone" and (local := re.match(r"\+[0-9]{1,3} ", part[a:b])):
                text = part[:a] + part[a + local.end() : b] + part[b:]
                examples.append((text, [(a, b - local.end(), "phone")]))
    return train(examples)


def personal_spans(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """``(doc_id, base, spans)`` per document, each an array of ``(start, end, kind)`` by start and kind.

    Places are in characters, ends exclusive.  ``spans`` holds the base spans and what the
    model adds beside them.  Null and empty texts have none.  Repeated rows each keep a row.
    """
    model = model or learn_from(docs)
    kind = "array<struct<start:int,end:int,kind:string>>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base, spans = [], []
            for text in batch["text"]:
                own, more = base_spans(text or ""), []
                starts, reach = [s for s, _, _ in own], list(accumulate((e for _, e, _ in own), max))
                for a, b in passages(text or ""):
                    context = text[max(a - 1, 0) : b + 1]
                    for x, y, k in model.spans(context):
                        x, y = x + max(a - 1, 0), y + max(a - 1, 0)
                        before = bisect_left(starts, y)  # base spans that start before this one ends
                        if not before or reach[before - 1] <= x:
                            more.append((x, y, k))
                base.append(own)
                spans.append(sorted(set(own + more), key=lambda s: (s[0], KINDS.index(s[2]))))
            rows = lambda found: [[dict(zip(("start", "end", "kind"), s)) for s in one] for one in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": rows(base), "spans": rows(spans)})

    schema = docs.select("doc_id", F.lit(None).cast(kind).alias("base"), F.lit(None).cast(kind).alias("spans")).schema
    return docs.select("doc_id", "text").mapInPandas(run, schema)
