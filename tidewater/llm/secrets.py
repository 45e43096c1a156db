"""Find secrets in texts through a trigram index.

Most rules can only match where certain three-letter strings stand, which are
derived from the rule's pattern.  Postings
(trigram, document) are built for the trigrams that the rules need; a rule's
candidates are the documents in which all trigrams of one of its alternatives
meet.  Only candidates are searched with the rule's pattern.  A rule without
such trigrams searches every text.

Everything is a DataFrame expression; no Python runs in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import texts_of
from .trigrams import needed_trigrams


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern, the group whose length counts, and its least length."""

    kind: str
    pattern: str
    least: int
    group: int = 0

    def trigrams(self) -> list[frozenset[str]]:
        """For each alternative, the trigrams that a text must hold; empty if some alternative has none."""
        return needed_trigrams(self.pattern)


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("bearer", r"(?i:bearer)\x20+([A-Za-z0-9._~+/-]+=*)", 20, 1),
)


def _postings(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The index: one row per trigram of the rules and document that holds it."""
    wanted = sorted({gram for rule in rules for need in rule.trigrams() for gram in need})
    lower = F.lower("text")
    held = F.array_compact(F.array(*[F.when(lower.contains(gram), F.lit(gram)) for gram in wanted]))
    return texts.select("doc_id", F.explode(held).alias("trigram"))


def _candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents and the rules that may match in them: _id, _rules."""
    needs = [(rule.kind, gram, number, len(need)) for rule in rules for number, need in enumerate(rule.trigrams())
             for gram in sorted(need)]
    uses = {gram: [n for n in needs if n[1] == gram] for gram in sorted({n[1] for n in needs})}
    used_by = F.create_map(*[x for gram, used in uses.items() for x in (F.lit(gram), F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(number).alias("alternative"), F.lit(size).alias("grams"))
        for kind, _, number, size in used]))])
    return (_postings(texts, rules).distinct().select("doc_id", F.inline(used_by[F.col("trigram")]))
            .groupBy("doc_id", "kind", "alternative", "grams").agg(F.count("*").alias("_met")).where("_met = grams")
            .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("kind").alias("_rules")))


def _matches(rule: Rule, number: int) -> Column:
    """Spans of the rule's matches from left to right, those too short left out.

    The text between matches and the matches themselves alternate, so adding up
    their lengths gives every match's place.
    """
    gaps = F.split("text", rule.pattern, -1)
    hits = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    parts = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))
    lengths = F.zip_with(F.slice(gaps, 1, F.size(hits)), F.zip_with(hits, parts, lambda hit, part: F.struct(
        F.length(hit).alias("hit"), F.length(part).alias("part"))), lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), hit["hit"].alias("hit"), hit["part"].alias("part")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("found"))

    def step(state: Column, match: Column) -> Column:
        first = state["at"] + match["gap"]
        span = F.struct(first.alias("start"), F.lit(number).alias("kind"), (first + match["hit"]).alias("end"))
        return F.struct((first + match["hit"]).alias("at"), F.when(
            match["part"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.aggregate(lengths, start, step, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every match of every rule in the whole texts: doc_id, spans.

    A span has start, kind (the rule's place in ``rules``) and end, counted in
    characters, and spans are sorted in this order.  Each rule's matches are the
    leftmost ones that do not overlap.  NULL and empty texts have none.  Rows
    that share an id are searched one by one.
    """
    texts = texts_of(docs)
    indexed = [rule for rule in rules if rule.trigrams()]
    searched = texts.join(_candidates(texts, tuple(indexed)), F.col("doc_id").eqNullSafe(F.col("_id")), "left") if indexed \
        else texts.withColumn("_rules", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = [F.when((F.array_contains("_rules", rule.kind) if rule in indexed else F.lit(True))
                    & F.col("text").rlike(rule.pattern), _matches(rule, number)).otherwise(none)
             for number, rule in enumerate(rules)]
    return searched.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))
