"""Personal data spans: exact patterns, plus looser candidates judged by weak supervision.

Four exact patterns (e-mail, IP address, payment card, phone) always count.
They leave out spans such as a phone number without country code or an
address spelled out as "name at host dot com".  Such candidates are found by
wider patterns, and several imperfect labelers vote on each: the format, a
gazetteer of cue words before it, and its surroundings.  Counting the vote
patterns over all documents, expectation-maximisation estimates how reliable
each labeler is.  The resulting probabilities train a classifier on the
candidates' shape, which decides what is added.

Only counts per vote pattern and shape leave the workers; their number is
fixed by the labelers, not by the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpacer.llm.corpus import read_table, written

KINDS = ("email", "ip", "card", "phone")
#: A candidate is added when the classifier is at least this sure.
SURE = 0.9

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

_SPELLED_EMAIL = re.compile(
    r"\b[A-Za-z0-9._-]{1,64} ?[\[(]? ?\bat\b ?[\])]? ?[A-Za-z0-9-]{1,64} ?[\[(]? ?\bdot\b ?[\])]? ?[A-Za-z]{2,10}\b")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![\w-])")
#: Words that announce personal data, by kind.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write", "correo", "kontakt", "courriel"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "telefono", "teléfono", "téléphone", "anruf", "whatsapp"),
}
_CUE = {kind: re.compile(r"\b(?:" + "|".join(words) + r")\b", re.I) for kind, words in CUES.items()}
_OTHER_CUE = re.compile(r"\b(?:version|isbn|issn|page|pages|price|total|date|order|model|room|section|chapter)\b|[$€£%]", re.I)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every exact match, by kind and start; matches that fail their check are dropped."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        if domain:
            while start > last and text[start - 1] in _LOCAL_CHARS:
                start -= 1
        if start < at:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


def candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int, int, int]]:
    """(kind, start, end, votes, shape) of looser matches that overlap no known span.

    ``votes`` packs one base-3 digit per labeler: 0 abstains, 1 is against,
    2 is for.  ``shape`` packs coarse features of the match itself.
    """
    found = []
    for kind, pattern in (("email", _SPELLED_EMAIL), ("phone", _LOCAL_PHONE)):
        for m in pattern.finditer(text):
            start, end = m.span()
            if any(start < b and a < end for _, a, b in known):
                continue
            digits = sum(c.isdigit() for c in m[0])
            before = text[max(0, start - 40):start]
            if kind == "phone":
                form = 2 if 9 <= digits <= 12 else 1
            else:
                form = 2 if "[" in m[0] or "(" in m[0] or digits else 0
            cue = 2 if _CUE[kind].search(before) else 0
            other = 1 if _OTHER_CUE.search(before[-15:]) or text[end:end + 1] in "%€$" and end < len(text) else 0
            near = 2 if any(0 <= start - b <= 60 or 0 <= a - end <= 60 for _, a, b in known) else 0
            votes = form + 3 * cue + 9 * other + 27 * near
            groups = len(re.findall(r"[0-9]+", m[0]))
            shape = min(digits, 15) + 16 * min(groups, 7) + 128 * ("(" in m[0] or "[" in m[0])
            found.append((kind, start, end, votes, shape))
    return found


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each vote pattern marks personal data, by expectation-maximisation.

    ``votes`` holds one row per pattern and one column per labeler (0, 1 or
    2).  The start favours labelers over chance and rare over common.
    """
    hot = np.stack([votes == v for v in range(3)], axis=2).astype(float)
    belief = 1 / (1 + np.exp(1.0 - 1.5 * ((votes == 2).sum(1) - (votes == 1).sum(1))))
    for _ in range(rounds):
        logs = []
        for share in (belief, 1 - belief):
            mass = counts * share
            table = np.einsum("p,plv->lv", mass, hot) + 0.5
            table /= table.sum(1, keepdims=True)
            logs.append(np.log((mass.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", hot, np.log(table)))
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return belief


def span_classifier(shapes: np.ndarray, belief: np.ndarray, counts: np.ndarray) -> dict[int, float]:
    """For each shape seen, the probability of personal data, shrunk towards no."""
    out = {}
    for shape in np.unique(shapes).tolist():
        mine = shapes == shape
        out[shape] = float((belief[mine] * counts[mine]).sum() / (counts[mine].sum() + 1))
    return out


def accepted_candidates(found: DataFrame) -> dict[tuple[str, int, int], float]:
    """Probabilities per (kind, votes, shape), learned from the candidates of all documents."""
    table = (found.select(F.explode("maybe").alias("c")).groupBy("c.kind", "c.votes", "c.shape")
             .agg(F.count("*").alias("n")).orderBy("kind", "votes", "shape").collect())
    sure = {}
    for kind in {r.kind for r in table}:
        mine = [r for r in table if r.kind == kind]
        packed = np.array([r.votes for r in mine])
        counts = np.array([r.n for r in mine], float)
        belief = reliabilities(np.stack([packed // 3 ** k % 3 for k in range(4)], axis=1), counts)
        shapes = span_classifier(np.array([r.shape for r in mine]), belief, counts)
        for r, b in zip(mine, belief.tolist(), strict=True):
            sure[(kind, r.votes, r.shape)] = (b * shapes[r.shape]) ** 0.5
    return sure


_SPANS = "array<struct<kind string, start int, end int>>"
_MAYBE = "array<struct<kind string, start int, end int, votes int, shape int>>"
_SUSPECT = re.compile(r"[0-9]|@|\bdot\b")


def find_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, exact, added) per row of ``docs`` (doc_id, text, ...): arrays of (kind, start, end).

    Positions count code points; ``end`` is exclusive.  Spans are ordered by
    kind (as in ``KINDS``), then start.  Null and empty texts have none.
    Repeated rows are searched once each.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, maybe = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = exact_spans(text) if _SUSPECT.search(text) else []
                exact.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans])
                maybe.append([dict(zip(("kind", "start", "end", "votes", "shape"), c, strict=True))
                              for c in (candidates(text, spans) if _SUSPECT.search(text) else [])])
            span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
            more = [*span, ("votes", pa.int32()), ("shape", pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(exact, pa.list_(pa.struct(span))), pa.array(maybe, pa.list_(pa.struct(more)))],
                names=["doc_id", "exact", "maybe"])

    found = written(docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, exact {_SPANS}, maybe {_MAYBE}"), "spans")
    sure = [k for k, p in accepted_candidates(found).items() if p >= SURE]
    codes = F.array(*[F.lit(f"{kind}:{votes}:{shape}") for kind, votes, shape in sure]).cast("array<string>")
    chosen = F.filter("maybe", lambda c: F.array_contains(codes, F.concat_ws(":", c["kind"], c["votes"], c["shape"])))
    return found.select("doc_id", "exact", F.transform(
        chosen, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))).alias("added"))


def _listed(spans: F.Column) -> F.Column:
    """The spans as text, by kind and start."""
    rank = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(rank, s["kind"]).alias("k"), s["start"].alias("a"),
                                                  s["end"].alias("b"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["a"], s["b"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document, with counts of the exact matches per kind."""
    found = find_spans(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("exact")), 256).alias("base_sha256"),
                        _listed(F.concat("exact", "added")).alias("spans"))
