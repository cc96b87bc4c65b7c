"""Personal data in texts: fixed patterns, then bootstrapped contexts.

E-mail and IP addresses, card and phone numbers follow fixed patterns. Other
identifiers (keys, tokens, account codes) have no fixed form, but stand in
telling contexts. Known identifiers are the seeds: the words before them are
candidate contexts. Contexts and the values found in them form a graph, on
which scores spread back and forth: a context is as good as its values, a
value as good as its best context. Values in contexts that score high enough
are reported as well; long keys are, wherever they stand.

Contexts are learned from long values with digits. Once they are known, a
second pass takes whatever stands in them, also short values, values without
digits and numbers in groups, if identifiers follow the context most of the
time: "call me" precedes phone numbers, but more often plain words.

Everything runs in Spark expressions, and only short mentions take part in the
rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm.common import with_row_numbers, written
from longshot.sources.tables import materialize, read_table

# Where a match can only begin at the start of a run of characters, the
# look-behind says so, or \G where the last match ended inside the run. With
# possessive repeats, every pattern then takes time linear in the text.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
FOUND = "found"
KINDS = [*PATTERNS, FOUND]

# A mention is a run of eight or more characters with a digit in it, between
# white space, quotes or brackets.
RUN = r"[^\s\"'()\[\]{}<>|,;]{8,}+"
# Long runs of hexadecimal digits are keys whatever stands around them.
KEY = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])"
CONTEXT_CHARS = 48
# A context is the two words before a value.
CONTEXT = r"(\S+)\s+(\S+)[\s\"'(\[{<]*$"
# A word after a context that an identifier may begin with: a long one with a
# digit, an address, a dialling code or a group of four.
LIKELY = r"(?=.*[0-9]).{8,}|@|^\+[0-9]|^\W*(?=[A-Za-z]*[0-9])[0-9A-Za-z]{4}\W*$"
MOST_WORDS = 2**31 - 1
# What may stand between a context and its value: white space, brackets and
# quotes, but not an empty pair of quotes.
OPENING = r"""(?:[\s(\[{<]|"(?!")|'(?!'))*+(?<=[\s"'()\[\]{}<>|,;])"""
# A value in a telling context: all that is quoted, a number in groups, or a
# run of characters with a letter or digit in it.
VALUE = (r"""(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')"""
         r"|(?=[A-Z]*+[0-9])[A-Z0-9]{4}(?:[ -][A-Z0-9]{4}(?![A-Za-z0-9]))++(?:[ -][A-Z0-9]{1,3}(?![A-Za-z0-9]))?+"
         r"|[0-9]{2,}+(?:[ -][0-9]{2,}+(?![A-Za-z]))++"
         r"|(?=[^\s\"'()\[\]{}<>|,;]*?[\p{L}\p{N}])[^\s\"'()\[\]{}<>|,;]++)")


def _matches(text: Column, pattern: str | Column, kept: Callable[[Column], Column] | None = None) -> Column:
    """All matches with their places: array<struct<start, end, value, before>>.

    ``before`` is the end of the text before a match. ``kept`` picks matches by
    their value; one cheap pattern and a test are faster than a fine pattern.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    empty = "array<struct<start:int,end:int,value:string,before:string>>"

    def place(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["value"])
        # Two values and the gaps beside them hold two words at least.
        before = F.right(F.concat(done["value_2"], done["gap"], done["value"], m["gap"]), F.lit(CONTEXT_CHARS))
        spans = F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), m["value"].alias("value"), before.alias("before"))))
        return F.struct(end.alias("at"), done["value"].alias("value_2"), m["gap"].alias("gap"), m["value"].alias("value"),
                        (F.when(kept(m["value"]), spans).otherwise(done["spans"]) if kept else spans).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("value_2"), F.lit("").alias("gap"), F.lit("").alias("value"),
                     F.array().cast(empty).alias("spans"))
    return F.when(F.size(values) == 0, F.array().cast(empty)).otherwise(
        F.aggregate(pairs, first, place, lambda done: done["spans"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True when the digits pass the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3)
                    & F.forall(F.split(v, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255),
    "card": lambda v: F.when(F.length(_digits(v)).between(16, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _base_spans(text: Column) -> Column:
    """Valid matches of the fixed patterns, by kind, then start."""
    def spans(kind: str) -> Column:
        found = F.filter(_matches(text, PATTERNS[kind]), lambda m: VALID[kind](m["value"]))
        return F.transform(found, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"),
                                                     m["start"].alias("start"), m["end"].alias("end")))

    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return F.concat(*[F.when(F.contains(text, F.lit(HINTS[k])), spans(k)).otherwise(none) if k in HINTS else spans(k)
                      for k in PATTERNS])


def _overlaps(spans: Column, m: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"]))


def telling_contexts(mentions: DataFrame, rounds: int = 3, least_score: float = 0.8,
                     least_values: int = 5, least_support: float = 0.001) -> DataFrame:
    """Contexts whose values are identifiers: (context, score).

    ``mentions`` has the columns context, value and seed. A context's score is
    the mean of its distinct values' scores, counting two unknown values more,
    so a context needs some evidence; a seed scores 1, any other value as much
    as its best context in the round before.

    A context also needs ``least_support`` of all distinct pairs of context and
    value. In a large corpus every common phrase has some identifiers behind it
    by chance. It leaves 1,000 contexts at most, whatever the corpus.
    """
    edges = materialize(mentions.groupBy("context", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")))
    score = (F.sum("score") / (F.count("*") + 2)).alias("score")
    contexts = edges.withColumn("score", F.col("seed")).groupBy("context").agg(score, F.count("*").alias("n"))
    for _ in range(rounds - 1):
        values = edges.join(contexts, "context").groupBy("value").agg(
            F.greatest(F.max("seed"), F.max("score")).alias("score"))
        contexts = materialize(edges.select("context", "value").join(values, "value").groupBy("context").agg(
            score, F.count("*").alias("n")))
    least = max(least_values, least_support * edges.count())
    return contexts.filter((F.col("score") >= least_score) & (F.col("n") >= least)).select("context", "score")


def _in_contexts(rows: DataFrame, contexts: DataFrame) -> DataFrame:
    """(row, first, second, next): each time that a text has the two words of a
    context, with the word that follows. ``contexts`` are 1,000 at most."""
    words = rows.select("row", F.split(F.lower("text"), r"\s+").alias("words"))
    windows = words.select("row", F.inline(F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", 2, MOST_WORDS).alias("b"), F.slice("words", 3, MOST_WORDS).alias("next"))))
    # Numbers are looked up faster than words.
    return windows.withColumn("key", F.xxhash64("a", "b")).join(
        F.broadcast(contexts.select("first", "second", F.xxhash64("first", "second").alias("key"))), "key").filter(
        "a = first and b = second").select("row", "first", "second", "next")


def trusted_contexts(rows: DataFrame, telling: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The telling contexts that identifiers follow most of the time.

    Everything that follows a context counts, each time it does, so that a
    common phrase with a few identifiers behind it is left alone.
    """
    share = F.avg(F.coalesce(F.col("next").rlike(LIKELY), F.lit(False)).cast("int"))
    return (_in_contexts(rows, telling).groupBy("first", "second").agg(share.alias("share"))
            .filter(F.col("share") >= least_share).drop("share"))


def values_in_contexts(rows: DataFrame, contexts: DataFrame) -> DataFrame:
    """(row, start, end): all values that stand in the given contexts.

    A join finds the contexts of each text. Only those are then looked for in
    it, so the time doesn't depend on how many there are in all.
    """
    quoted = lambda c: F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    # Once its size is known, Spark sends a small table to the texts.
    held = written(_in_contexts(rows, contexts).groupBy("row").agg(F.array_join(F.collect_set(
        F.concat(quoted(F.col("first")), F.lit(r"\s+"), quoted(F.col("second")))), "|").alias("contexts")), "held")
    lead = F.concat(F.lit(r"(?<!\S)(?iu:(?:"), F.col("contexts"), F.lit("))" + OPENING))
    matches = rows.join(held, "row").select("row", lead.alias("lead"), F.explode(
        _matches(F.col("text"), F.concat(lead, F.lit(VALUE)))).alias("m"))
    start = F.col("m.start") + F.length(F.regexp_substr("m.value", F.concat(F.lit("^"), F.col("lead"))))
    return matches.select("row", start.alias("start"), F.col("m.end").alias("end"))


def _spans(keyed: DataFrame) -> DataFrame:
    """(row, base, spans) of numbered documents."""
    rows = keyed.select("row", F.coalesce("doc.text", F.lit("")).alias("text"))
    scanned = written(rows.select("row", _base_spans(F.col("text")).alias("base"),
                                  _matches(F.col("text"), RUN, lambda v: v.rlike("[0-9]")).alias("mentions")), "mentions")
    word = lambda i: F.regexp_extract(F.lower("m.before"), CONTEXT, i)
    mentions = (scanned.select("row", "base", F.explode("mentions").alias("m"))
                .select("row", "base", "m.start", "m.end", F.lower("m.value").alias("value"), word(1).alias("first"),
                        word(2).alias("second"), _overlaps(F.col("base"), F.col("m")).alias("known"))
                .withColumn("key", F.col("value").rlike(KEY)))
    keys = mentions.filter("key").select("row", "start", F.explode(_matches(F.col("value"), KEY)).alias("m")).select(
        "row", (F.col("start") + F.col("m.start")).alias("start"), (F.col("start") + F.col("m.end")).alias("end"))

    context = F.struct("first", "second").alias("context")
    telling = telling_contexts(mentions.filter("second != ''").select(
        context, "value", (F.col("known") | F.col("key")).alias("seed")))
    trusted = written(trusted_contexts(rows, written(telling.select("context.*"), "telling")), "contexts")
    told = mentions.filter("not key").join(trusted, ["first", "second"]).select("row", "start", "end")
    found = keys.unionByName(told).withColumn("whole", F.lit(False)).unionByName(
        values_in_contexts(rows, trusted).withColumn("whole", F.lit(True)))
    found = found.groupBy("row").agg(F.collect_list(F.struct("start", "end", "whole")).alias("found"))
    return scanned.select("row", "base").join(found, "row", "left").select(
        "row", "base", F.concat("base", _besides(F.col("base"), F.col("found"))).alias("spans"))


def _besides(base: Column, found: Column) -> Column:
    """The found spans that overlap neither the base nor each other; whole
    values take the place of the runs and keys inside them."""
    free = F.filter(F.coalesce(found, F.array()), lambda s: ~_overlaps(base, s))
    whole = F.filter(free, lambda s: s["whole"])
    more = F.concat(whole, F.filter(free, lambda s: ~s["whole"] & ~_overlaps(whole, s)))
    return F.array_sort(F.array_distinct(F.transform(more, lambda s: F.struct(
        F.lit(KINDS.index(FOUND)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns the columns of ``docs`` but ``text``, and ``base`` and ``spans``:
    arrays of (kind, start, end), where kind counts through ``KINDS``, start
    and end count characters, and end is exclusive. ``spans`` holds ``base``
    and the keys and identifiers found by context, none of which overlaps it.

    A null text counts as empty and has no spans. Repeated rows, null ids and
    further columns pass through, but for columns named base or spans.
    """
    keyed = with_row_numbers(docs)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", "base", "spans")]
    return keyed.select("row", *([F.struct(*kept).alias("rest")] if kept else [])).join(_spans(keyed), "row").select(
        *(["rest.*"] if kept else []), "base", "spans")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in
    ``[email]``; a null text stays null, and all columns keep their places."""
    keyed = with_row_numbers(docs)
    hidden = written(_spans(keyed).select("row", "spans").filter(F.size("spans") > 0), "spans")
    text, labels = F.col("doc.text"), F.array(*[F.lit(f"[{k}]") for k in KINDS])
    # Overlapping spans are replaced once, under the kind of the first.
    spans = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cut(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        kept = F.substr(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(done["parts"], F.array(kept, labels[s["kind"]])))
                        .otherwise(done["parts"]).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(spans, first, cut, lambda d: F.concat(
        F.array_join(d["parts"], ""), F.substr(text, d["at"] + 1)))
    return keyed.join(hidden, "row", "left").select(*[
        F.when(F.col("spans").isNull(), text).otherwise(clean).alias(c) if c == "text" else F.col("doc")[c].alias(c)
        for c in docs.columns])


def run_document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return find_identifiers(docs).select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
