"""Secret scans: fixed patterns, and random-looking strings told from identifiers by Markov models.

Three patterns find assignments to secret-like names, access key ids and long hex
runs.  Everything else is judged by two first-order character models, one of random
strings and one of ordinary identifiers.  A candidate string counts as a secret when
the mean log-likelihood ratio per character favours the random model by more than a
threshold.  The models are tables of character pairs trained from labelled samples.

Texts are scanned whole, once, inside tasks; nothing is shuffled.

Edge cases: a NULL text is empty and holds no secrets.  Candidates longer than
any real key are scanned like all others.  Strings overlapping a pattern's match are
not reported twice.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.llm.texts import add_arrow_columns, distinct_sample, put_back, set_aside

# Kind, pattern, and the fewest characters of the named group that count.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
PATTERNS = (
    ("assign", ASSIGN, 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
BASE_KINDS = tuple(p[0] for p in PATTERNS)
RANDOM = "random"
# Strings the models judge: runs of key characters.  Those without letters and digits are dividers.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
ALPHABET = string.ascii_letters + string.digits + "+/_-="
MIN_RATIO = 0.5
SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def pair_log_odds(labelled: Iterable[tuple[str, bool]]) -> dict[str, float]:
    """Train both models from (string, is_random) samples; return each character pair's log-likelihood ratio.

    Pairs are counted per label with add-half smoothing over the alphabet.
    """
    pairs, firsts = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    for text, is_random in labelled:
        for a, b in zip(text, text[1:]):
            pairs[is_random][a + b] += 1
            firsts[is_random][a] += 1

    def log_p(label: bool, a: str, b: str) -> float:
        return math.log((pairs[label][a + b] + 0.5) / (firsts[label][a] + 0.5 * len(ALPHABET)))

    return {a + b: log_p(True, a, b) - log_p(False, a, b) for a in ALPHABET for b in ALPHABET}


def ratio(text: str, odds: dict[str, float]) -> float:
    """Mean log-likelihood ratio per character pair; above 0 the string looks random.

    A repeated character never speaks for randomness: "aaaa" is rare among names, but no key.
    """
    return sum(min(odds.get(a + b, 0.0), 0.0) if a == b else odds.get(a + b, 0.0) for a, b in zip(text, text[1:])) / max(1, len(text) - 1)


def random_samples(count: int = 4000, seed: int = 7) -> list[str]:
    """Labelled random strings: uniform draws over the alphabets that keys are issued in."""
    draw = random.Random(seed)
    alphabets = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789abcdef")
    return ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(16, 64))) for _ in range(count)]


def identifier_samples(docs: DataFrame, sample_rows: int = 2000) -> list[str]:
    """Ordinary identifiers: words of a bounded sample of documents, joined as names in code and paths are.

    The sample holds about ``sample_rows`` different texts drawn by hash, the same on every run.
    """
    found = F.regexp_extract_all(F.col("text"), F.lit(r"(?<![A-Za-z0-9])[A-Za-z]{3,12}(?![A-Za-z0-9])"), F.lit(0))
    rows = (
        distinct_sample(docs, sample_rows)
        .select(F.slice(found, 1, 60).alias("names"))
        .collect()
    )
    draw = random.Random(11)
    names = []
    for row in rows:
        for i in range(0, len(row.names) - 3, 3):
            a, b, c = row.names[i : i + 3]
            joined = draw.choice(("_", "-", "/", "")).join((a, b.capitalize() if draw.random() < 0.3 else b, c))
            joined = joined.upper() if draw.random() < 0.15 else joined  # as constants are written
            names.append(joined + draw.choice(("", "", str(draw.randint(0, 9999)), f"-{draw.randint(0, 99)}")))
    return names or ["ordinary_identifier_name", "another-plain-name-01"]


def find_secrets(text: str, odds: dict[str, float], min_ratio: float = MIN_RATIO) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text by start, in code points, ends exclusive."""
    spans = [
        (m.start(), k, m.end())
        for k, (_, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    taken = sorted((s, e) for s, _, e in spans)
    for m in CANDIDATE.finditer(text):
        if ratio(m.group(), odds) > min_ratio and not any(s < m.end() and m.start() < e for s, e in taken):
            spans.append((m.start(), len(PATTERNS), m.end()))
    kinds = (*BASE_KINDS, RANDOM)
    return [(kinds[k], s, e) for s, k, e in sorted(spans)]


def scan(docs: DataFrame, text: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) spans by start.

    The models are trained on random strings and on identifiers from ``docs``; their
    table holds one number per pair of characters.
    """
    labelled = [(s, True) for s in random_samples()] + [
        (s, False) for s in identifier_samples(docs.select("doc_id", F.col(text).alias("text")))
    ]
    odds = pair_log_odds(labelled)

    def prepare():
        def spans(texts: pa.Array) -> list[pa.Array]:
            found = [
                [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, odds, min_ratio)]
                for t in texts.to_pylist()
            ]
            return [pa.array(found, type=_ARROW_SPANS)]

        return spans

    return add_arrow_columns(docs, text, [T.StructField("secrets", T.ArrayType(SPAN))], prepare)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mask: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all documents stay.

    Overlapping spans are masked as one.  ``n_chars``, where present, follows the new text.
    """

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.concat(state["out"], gap, F.when(fresh, mask).otherwise("")).alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate(
        "secrets", start, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    )
    scanned = scan(set_aside(docs, ["doc_id", "text"]), **options)
    text = F.when(F.size("secrets") == 0, F.col("text")).otherwise(masked)
    return put_back(scanned.select("doc_id", text.alias("text"), "document"), docs, ["doc_id", "text"], new_text=True)
