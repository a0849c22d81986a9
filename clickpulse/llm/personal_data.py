"""Personal data in texts: fixed forms, and what stands where they stand.

Addresses, card and phone numbers of a fixed form are found by regular
expressions. With long hexadecimal keys they are also seeds: the words before them
are lexical patterns, and other tokens with digits after the same words are
candidates. Patterns and candidates form a graph. Each round scores a pattern by
the instances it brings up and an instance by its patterns. A token that stands
directly after a trusted pattern is an identifier of a form nobody wrote down;
the same token elsewhere is not.

All work is on DataFrame columns; texts are read once and not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import reliable_checkpoint

# Each expression starts where a run of its characters starts, or where the
# last match ended, so long runs take linear time; repeats never backtrack.
NAME = "A-Za-z0-9._%+-"
FORMS = {
    "email": rf"(?:(?<![{NAME}])|\G)[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a form to be looked for; most texts hold none of it.
HINTS = {"email": "@", "phone": r"\+", "ip": "[0-9]", "card": "[0-9]"}
# A token with a digit that no fixed form covers.
OTHER = "id"
NOTHING = ""         # kind of the one row that every document has besides its matches
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
KEY = "[0-9A-Fa-f]{32}"  # in a token: a key or a password's digest
# The last word before a match; with the one before it, if it is punctuation only.
CUE = r"(\S*[\p{L}\p{N}]\S*(?:\s+[^\s\p{L}\p{N}]+)*|\S+)$"
SPACE = " \t\n\x0b\x0c\r"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

ROUNDS = 3
MIN_SEEDS = 5        # different seeds a pattern must have brought up
MIN_CONFIDENCE = 0.8


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the end counts double."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.char_length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    digits = _digits(found)
    return (F.when(kind == "ip", found.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
            .when(kind == "card", F.when(F.char_length(digits).between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.char_length(digits).between(8, 15)).otherwise(True))


def _matches(rows: DataFrame) -> DataFrame:
    """``row, doc_id, kind, start, end, found, cue`` of every valid match; ``cue`` is the word before it.

    What lies between the matches gives their places: a match starts after all
    gaps and matches before it. Each document also has a row of kind ``NOTHING``.
    """
    def of(kind: str, form: str, text: Column) -> Column:
        cue = lambda gap: F.lower(F.regexp_extract(F.right(F.rtrim(gap, F.lit(SPACE)), F.lit(60)), CUE, 1))
        gaps = F.transform(F.split(text, form, -1), lambda gap: F.struct(F.char_length(gap).alias("size"), cue(gap).alias("cue")))
        return F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("found"), gaps.alias("gaps"))

    holding = lambda hint: F.when(F.col("text").rlike(hint), F.col("text"))
    forms = [*(of(kind, form, holding(HINTS[kind])) for kind, form in FORMS.items()), of(OTHER, TOKEN, holding("[0-9]")), of(NOTHING, "^", F.lit(""))]
    each = rows.select("row", "doc_id", F.explode(F.array(*forms)).alias("m"))
    each = (each.where("size(m.found) > 0")
            .select("row", "doc_id", "m.kind", "m.gaps", F.posexplode("m.found").alias("nth", "found"))
            .select("row", "doc_id", "kind", "nth", "found", F.char_length("found").alias("size"),
                    F.element_at("gaps", F.col("nth") + 1).alias("gap")))
    before = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap.size") + F.col("size")).over(before)
    return (each.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
            .where(_valid(F.col("kind"), F.col("found")))
            .select("row", "doc_id", "kind", "start", "end", "found", F.col("gap.cue").alias("cue")))


def _outside_forms(matches: DataFrame) -> DataFrame:
    """All matches but tokens that overlap one of a fixed form."""
    fixed, text = F.col("kind").isin(*FORMS), Window.partitionBy("row").orderBy("start", "end")
    reached = F.max(F.when(fixed, F.col("end"))).over(text.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ahead = F.min(F.when(fixed, F.col("start"))).over(text.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    clear = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("end")) >= F.col("end"))
    return matches.withColumn("clear", (F.col("kind") != OTHER) | clear).where("clear").drop("clear")


def trusted_patterns(matches: DataFrame) -> DataFrame:
    """``pattern``: hashes of the words after which what stands is personal data."""
    seed = (F.col("kind") != OTHER) | F.col("found").rlike(KEY)
    edges = reliable_checkpoint(
        matches.where((F.col("kind") != NOTHING) & (F.col("cue") != "")).groupBy(F.xxhash64("cue").alias("pattern"), F.xxhash64("found").alias("instance"))
        .agg(F.max(seed.cast("double")).alias("seed")))
    patterns = edges.groupBy("pattern").agg(F.sum("seed").alias("seeds"), F.avg("seed").alias("trust"))
    for _ in range(ROUNDS):
        instances = edges.join(patterns.where(f"seeds >= {MIN_SEEDS}"), "pattern").groupBy("instance").agg(
            F.greatest(F.max("seed"), F.avg("trust")).alias("score"))
        patterns = edges.join(instances, "instance", "left").groupBy("pattern").agg(
            F.sum("seed").alias("seeds"), F.avg(F.coalesce("score", "seed")).alias("trust"))
        patterns = reliable_checkpoint(patterns)
    return patterns.where(f"seeds >= {MIN_SEEDS} and trust >= {MIN_CONFIDENCE}").select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row.

    ``spans`` is an array of ``(rank, kind, start, end)`` in code points, end
    exclusive, in order of kind (the fixed forms, then other identifiers) and
    start. Null and empty texts have none; repeated rows and rows without an id
    are searched like any other.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = reliable_checkpoint(_outside_forms(_matches(rows)))
    other = (found.where(F.col("kind") == OTHER).withColumn("pattern", F.xxhash64("cue"))
             .join(trusted_patterns(found), "pattern", "left_semi").drop("pattern"))
    rank = F.array_position(F.array(*map(F.lit, [*FORMS, OTHER])), F.col("kind")).cast("int")
    span = F.when(F.col("kind") != NOTHING, F.struct(rank.alias("rank"), "start", "end", "kind"))
    return (found.where(F.col("kind") != OTHER).unionByName(other).groupBy("row", "doc_id")
            .agg(F.sort_array(F.collect_list(span)).alias("spans")).drop("row"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
