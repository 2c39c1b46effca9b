"""Secrets in texts, found with a trigram index and built-in column functions only.

Every rule's pattern is read once to learn which three-letter pieces each of its matches must
hold. An inverted index lists the documents that hold each of these pieces. A document is
checked against a rule if the postings of one of the rule's piece sets all name it. A rule
without such pieces, like a run of hex digits, is checked against every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACEHOLDER = "[secret]"
MOST_STRINGS = 64
SPANS_AT_ONCE = 256
SPANS = "array<struct<begin:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """A pattern in the syntax that Python and Java share; ``least`` characters are asked of ``group``."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of access tokens and keys.
KNOWN_FORMATS = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    # The whole key up to its end line; of a key cut short, the lines that follow its begin line.
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*(?:-[^-]+){0,20}-----END [A-Z ]{0,20}PRIVATE KEY-----"
                        r"|(?:\s+[A-Za-z0-9+/=]{40,}){0,200})"),
)
ALL_RULES = BASE_RULES + KNOWN_FORMATS


def _either(one: set[frozenset[str]], other: set[frozenset[str]]) -> set[frozenset[str]]:
    """Both conditions at once: every pairing of their piece sets."""
    both = {a | b for a, b in product(one, other)}
    return both if len(both) <= MOST_STRINGS else min(one, other, key=len)


def _pieces(strings: set[str]) -> set[frozenset[str]]:
    return {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}


def _strings(token: tuple) -> set[str] | None:
    """All strings that one parsed item can match, lower-cased, if they are few."""
    kind, value = token
    if kind is sre.LITERAL:
        return {chr(value).lower()}
    if kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is sre.SUBPATTERN:
        return _sequence_strings(value[-1])
    if kind is sre.BRANCH:
        parts = [_sequence_strings(p) for p in value[1]]
        return None if any(p is None for p in parts) else set().union(*parts)
    if kind is sre.MAX_REPEAT and value[1] != sre.MAXREPEAT and value[1] <= 4:
        part = _sequence_strings(value[2])
        if part is not None:
            return {"".join(x) for n in range(value[0], value[1] + 1) for x in product(part, repeat=n)}
    return None


def _sequence_strings(tokens) -> set[str] | None:
    found = {""}
    for token in tokens:
        own = _strings(token)
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def required_pieces(pattern: str) -> set[frozenset[str]]:
    """Alternative sets of trigrams: each match of ``pattern``, lower-cased, holds all of at least one set.

    An empty set among them means that the pattern asks for no trigram."""
    def sequence(tokens) -> set[frozenset[str]]:
        asked, literal = {frozenset()}, {""}
        for token in tokens:
            own = _strings(token)
            if own is not None and len(literal) * len(own) <= MOST_STRINGS:
                literal = {a + b for a, b in product(literal, own)}
                continue
            asked, literal = _either(asked, _pieces(literal)), {""}
            kind, value = token
            if kind is sre.SUBPATTERN:
                asked = _either(asked, sequence(value[-1]))
            elif kind is sre.BRANCH:
                asked = _either(asked, set().union(*(sequence(p) for p in value[1])))
            elif kind is sre.MAX_REPEAT and value[0] > 0:
                asked = _either(asked, sequence(value[2]))
        return _either(asked, _pieces(literal))

    found = sequence(regex_parser.parse(pattern))
    return {s for s in found if not any(t < s for t in found)}


def postings(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """Inverted index over whole texts: a row (``piece``, ``doc_id``) for each of ``pieces`` that a text holds in any case."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.filter(F.array(*[F.when(F.contains("low", F.lit(p)), F.lit(p)) for p in pieces]), lambda p: p.isNotNull())
    return low.select("doc_id", held.alias("held")).select("doc_id", F.explode_outer("held").alias("piece")).where("piece is not null")


def candidates(docs: DataFrame, rules: tuple[Rule, ...], name: str = "kinds") -> DataFrame:
    """``doc_id`` with ``name``, the kinds of the rules whose postings all name the document."""
    spark = docs.sparkSession
    asked = [(rule.kind, f"{rule.kind}{i}", piece, len(pieces)) for rule in rules
             for i, pieces in enumerate(sorted(map(sorted, required_pieces(rule.pattern)))) for piece in pieces]
    if not asked:
        return docs.select("doc_id", F.array().cast("array<string>").alias(name)).limit(0)
    sets = spark.createDataFrame(asked, "kind string, alternative string, piece string, pieces int")
    index = postings(docs, sorted({piece for _, _, piece, _ in asked}))
    return (index.join(F.broadcast(sets), "piece").groupBy("doc_id", "kind", "alternative", "pieces")
            .agg(F.count("*").alias("n")).where("n >= pieces")
            .groupBy("doc_id").agg(F.collect_set("kind").alias(name)))


def _matches(text: Column, rule: Rule) -> tuple[Column, Column, Column]:
    """The gaps before, between and after a rule's matches, the matches, and whether each is long enough."""
    gaps = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    return gaps, found, F.transform(value, lambda v: F.char_length(v) >= rule.least)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """``rule``'s spans in code points, from the lengths of the gaps and matches before each.

    Adding a span to a list copies the list. So the matches are taken in short runs, each with positions of its own, and
    the runs are moved to their places afterwards."""
    gaps, found, enough = _matches(text, rule)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + part["size"]
        span = F.struct(begin.alias("begin"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(part["enough"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    parts = F.transform(F.arrays_zip(gaps.alias("g"), found.alias("f"), enough.alias("e")),
                        lambda x: F.struct(F.char_length(x["g"]).alias("gap"), F.coalesce(F.char_length(x["f"]), F.lit(0)).alias("size"),
                                           F.coalesce(x["e"], F.lit(False)).alias("enough")))
    def runs(parts: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(parts), F.lit(SPANS_AT_ONCE))
        return F.transform(first, lambda i: F.aggregate(F.slice(parts, i, F.lit(SPANS_AT_ONCE)), start, step))

    def moved(runs: Column) -> Column:
        begins = F.aggregate(runs, F.array(F.lit(0)), lambda at, run: F.concat(at, F.array(F.element_at(at, -1) + run["at"])))
        return F.flatten(F.transform(F.arrays_zip(runs.alias("run"), begins.alias("at")), lambda x: F.transform(
            F.coalesce(x["run"]["spans"], F.array().cast(SPANS)), lambda s: F.struct(
                (s["begin"] + x["at"]).alias("begin"), s["rank"].alias("rank"), (s["end"] + x["at"]).alias("end"), s["kind"].alias("kind")))))

    return _once(_once(parts, runs), moved)


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with a condition per rule that says whether its texts are to be checked."""
    indexed = tuple(r for r in rules if frozenset() not in required_pieces(r.pattern))
    name = "kinds"
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    found = candidates(docs, indexed, name)
    checks = {r.kind: F.coalesce(F.array_contains(name, r.kind), F.lit(False)) if r in indexed else F.lit(True) for r in rules}
    return docs.join(found, "doc_id", "left"), checks


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, the spans of each text: begin, rank of the rule, end, kind.

    Positions count code points and the end is exclusive. Matches of one rule don't overlap, those of
    different rules may. Spans are ordered by begin, then by rule. Null and empty texts have none. Rows may
    repeat; other columns are ignored. Needs a ``doc_id`` that isn't null.
    """
    texts, checks = _with_candidates(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), rules)
    empty = F.array().cast(SPANS)
    found = [F.when(checks[r.kind] & F.rlike("text", F.lit(r.pattern)), _spans(F.col("text"), r, i)).otherwise(empty)
             for i, r in enumerate(rules)]
    return texts.select("doc_id", F.array_sort(F.flatten(F.array(*found))).alias("secrets"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = ALL_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder; all other columns and clean texts stay.

    The last rules come first: their formats are longer, and a part replaced before would hide the rest."""
    texts, checks = _with_candidates(docs, rules)
    for rule in reversed(rules):
        gaps, found, enough = _matches(F.col("text"), rule)
        kept = F.transform(F.arrays_zip(gaps.alias("g"), found.alias("f"), enough.alias("e")),
                           lambda x: F.concat(x["g"], F.when(x["e"], PLACEHOLDER).otherwise(F.coalesce(x["f"], F.lit("")))))
        texts = texts.withColumn("text", F.when(checks[rule.kind] & F.rlike("text", F.lit(rule.pattern)), F.array_join(kept, ""))
                                 .otherwise(F.col("text")))
    return texts.select(*docs.columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Counts, digest and list of secrets for every text of ``documents``."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES),
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
