"""Find credentials in texts with rules looked up in a trigram index.

Most texts hold no secret, and most rules need some fixed letters.  Each rule's
regular expression is turned into a Boolean query on trigrams that any match must
contain.  Every block of texts gets an inverted index of just these trigrams; the
query intersects and unites the postings, and only the texts that remain are
searched with the expression itself.  A rule without mandatory trigrams searches
every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm import words
from connlens.llm.session import prepare_text_session
from connlens.sources.tables import read_table


def trigram_query(pattern) -> tuple | None:
    """A query on lower-case trigrams that every match satisfies; None if there is none.

    A query is ("gram", text), ("and", queries) or ("or", queries).
    """
    needs: list[tuple] = []
    run = ""

    def flush() -> None:
        nonlocal run
        needs.extend(("gram", run[k:k + 3]) for k in range(len(run) - 2))
        run = ""

    for kind, value in (parser.parse(pattern) if isinstance(pattern, str) else pattern):
        if kind is op.LITERAL and value < 128:
            run += chr(value).lower()
            continue
        flush()
        inner = None
        if kind is op.SUBPATTERN:
            inner = trigram_query(value[3])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
            inner = trigram_query(value[2])
        elif kind is op.BRANCH:
            branches = [trigram_query(branch) for branch in value[1]]
            inner = ("or", branches) if all(branches) else None
        if inner:
            needs.append(inner)
    flush()
    return needs[0] if len(needs) == 1 else ("and", needs) if needs else None


def _grams(query: tuple | None) -> set[str]:
    if query is None:
        return set()
    return {query[1]} if query[0] == "gram" else set().union(*map(_grams, query[1]))


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one group of a match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    query: tuple | None = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "query", trigram_query(self.pattern))

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.least:
                yield match.span()


#: Kinds in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github_token", r"github_pat_[A-Za-z0-9_]{22,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")

_TYPE = "array<struct<kind: string, start: long, end: long>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class TrigramIndex:
    """Postings of chosen trigrams: for each, the sorted numbers of the texts that hold it."""

    def __init__(self, grams: set[str]):
        self.grams = sorted(grams)
        self.code = np.zeros(1 << 24, dtype=np.uint8 if len(grams) < 255 else np.uint16)
        for k, gram in enumerate(self.grams, 1):
            a, b, c = gram.encode("ascii")
            self.code[a << 16 | b << 8 | c] = k

    def postings(self, buffer: bytes, text_starts: np.ndarray) -> dict[str, np.ndarray]:
        chars = np.frombuffer(buffer, dtype=np.uint8).astype(np.int32)
        found = self.code[(chars[:-2] << 16) | (chars[1:-1] << 8) | chars[2:]] if len(chars) > 2 else chars[:0]
        at = np.flatnonzero(found)
        text = np.searchsorted(text_starts, at, side="right") - 1
        return {gram: np.unique(text[found[at] == k]) for k, gram in enumerate(self.grams, 1)}


def matching_texts(query: tuple | None, postings: dict[str, np.ndarray], n_texts: int) -> np.ndarray:
    """Numbers of the texts that a rule must search."""
    if query is None:
        return np.arange(n_texts)
    if query[0] == "gram":
        return postings[query[1]]
    parts = [matching_texts(part, postings, n_texts) for part in query[1]]
    out = parts[0]
    for part in parts[1:]:
        out = np.intersect1d(out, part) if query[0] == "and" else np.union1d(out, part)
    return out


def find_secrets(texts: list[str | None], rules: tuple[Rule, ...] = RULES,
                 index: TrigramIndex | None = None) -> list[list[dict]]:
    """Spans of each text in code points, by start and then by kind."""
    index = index or TrigramIndex(set().union(*(_grams(rule.query) for rule in rules)))
    found: list[list[tuple]] = [[] for _ in texts]
    for first, last, buffer, starts in words.chunks([words.to_bytes(t) for t in texts], words.SPACED_FOLDED):
        postings = index.postings(buffer, starts)
        for number, rule in enumerate(rules):
            for k in matching_texts(rule.query, postings, last - first) + first:
                found[k] += [(start, number, end) for start, end in rule.spans(texts[k] or "")]
    return [[{"kind": rules[number].kind, "start": start, "end": end} for start, number, end in sorted(spans)]
            for spans in found]


def secret_spans(text: str | Column) -> Column:
    """An array column with kind, start and end of every secret; null texts have none."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = TrigramIndex(set().union(*(_grams(rule.query) for rule in RULES)))
        for batch in batches:
            yield pa.array(find_secrets(batch.to_pylist(), RULES, index), _ARROW)

    return F.arrow_udf(run, _TYPE)(text)


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = docs.select(F.col(id_col).alias("doc_id"), secret_spans(text_col).alias("_spans"))
    return found.select(
        "doc_id",
        *[F.size(_of_kinds("_spans", kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(_of_kinds("_spans", *BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("_spans")).alias("spans"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    prepare_text_session(spark)
    return secrets_report(read_table(spark, data_dir, "documents"))
