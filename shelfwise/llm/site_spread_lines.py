"""Remove boilerplate lines: the same line on many sites, in otherwise different documents.

1. Every line gets a hash of its trimmed text; a HyperLogLog sketch of the sites
   that carry it is built per hash by ordinary (mergeable) aggregation.
2. The sketch alone decides lines that are clearly below or above the site
   threshold.  Lines whose estimate is near it get an exact distinct count.
3. A boilerplate line stays in the document with the smallest id that has it and
   goes from all others, so no text vanishes from the corpus.

A line also stays in near copies of the document that keeps it, such as mirrored
pages: those share their whole text, not boilerplate, and are left to
document-level de-duplication.  Only documents that it links directly count as near
copies: their word shingles are compared exactly, with its threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.jaccard_join import PERCENT, WORDS_PER_SHINGLE
from shelfwise.llm.staging import parted, stored

#: Sites that must carry a line before it counts as boilerplate.
MIN_SITES = 5
#: The same for lines of ``LONG_LINE_CHARS`` or more, which nobody writes twice by chance.
LONG_LINE_MIN_SITES = 2
LONG_LINE_CHARS = 200
#: Estimates this close to the threshold (as a share of it) are counted exactly; over three standard errors.
NEAR = 0.1
_LOG2_REGISTERS = 12
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACES = "\t\n\x0b\x0c\r"


def _line_keys(text: Column) -> Column:
    """One hash per line, null for blank lines, in line order."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES, long_min_sites: int = LONG_LINE_MIN_SITES) -> DataFrame:
    """(line, first_doc, sites) of the lines that enough distinct sites carry.

    ``lines`` has line (hash), is_long, site and doc_id.  A null site counts as
    one site of its own; ``first_doc`` is the smallest non-null id.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col("site").cast("string")), F.lit("null"))  # sketches skip empty strings
    needed = F.when(F.col("is_long"), long_min_sites).otherwise(min_sites)
    spread = (
        lines.groupBy("line", "is_long")
        .agg(F.hll_sketch_agg(site, F.lit(_LOG2_REGISTERS)).alias("sketch"), F.min("doc_id").alias("first_doc"), F.count("*").alias("uses"))
        .where(F.col("uses") >= needed)
        .select("line", "is_long", "first_doc", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= needed * (1 - NEAR))
    )
    spread = stored(spread, "line_spread")
    is_near = F.col("sites") <= needed * (1 + NEAR)
    exact = (
        lines.join(spread.where(is_near).select("line"), "line", "left_semi")
        .groupBy("line", "is_long").agg(F.count_distinct(site).alias("sites"), F.min("doc_id").alias("first_doc"))
        .where(F.col("sites") >= needed)
    )
    columns = ["line", "first_doc", "sites"]
    return spread.where(~is_near).select(columns).unionByName(exact.select(columns))


def _shingles(text: Column) -> Column:
    """Hashes of the distinct word shingles, by the rules of `jaccard_join.shingle_sets`."""
    words = F.array_remove(F.split(F.translate(text, _UPPER + _SPACES, _LOWER + " " * len(_SPACES)), " "), "")

    def windows(held: Column) -> Column:
        starts = F.slice(held, 1, F.greatest(F.size(held) - (WORDS_PER_SHINGLE - 1), F.lit(1)))
        return F.transform(starts, lambda word, at: F.xxhash64(word, *(F.get(held, at + step) for step in range(1, WORDS_PER_SHINGLE))))

    # As the only element of an array, the word hashes are computed once and not for every window.
    return F.array_distinct(F.transform(F.array(F.transform(words, lambda word: F.xxhash64(word))), windows)[0])


def _near_copies(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (page, keeper) of ``pairs`` whose shingle sets reach the similarity; ``texts`` has page and text."""
    pairs = stored(pairs, "line_page_pairs")
    roles = pairs.select("page", F.lit(False).alias("keeps")).unionByName(pairs.select(F.col("keeper").alias("page"), F.lit(True).alias("keeps")))
    sides = stored(roles.groupBy("page").agg(F.bool_or("keeps").alias("is_keeper"), F.bool_or(~F.col("keeps")).alias("is_page")), "line_page_sides")
    # Only texts that are compared move.  The joins are of one kind at every size, so that cost grows evenly.
    needed, _ = parted(texts, F.col("page.doc_id"), sides.select("page.doc_id"))
    sets = stored(needed.join(sides.hint("merge"), "page").dropDuplicates(["page"]).select("page", "is_page", "is_keeper", _shingles(F.col("text")).alias("shingles")), "line_page_shingles")
    side = lambda name: sets.where(f"is_{name}").select(F.col("page").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    common = F.size(F.array_intersect("page_shingles", "keeper_shingles"))
    return pairs.join(side("page").hint("merge"), "page").join(side("keeper").hint("merge"), "keeper").where(
        100 * common >= PERCENT * (F.size("page_shingles") + F.size("keeper_shingles") - common)).select("page", "keeper")


def remove_boilerplate(docs: DataFrame, site_column: str = "source", min_sites: int = MIN_SITES, long_min_sites: int = LONG_LINE_MIN_SITES) -> DataFrame:
    """(doc, text, n_lines, n_removed): every input row as a struct, with its text after removal.

    Null text stays null and has no lines; blank lines are never removed.  Rows
    that repeat an id and text get the same result.  Rows without an id take
    part, and never are the one that keeps a boilerplate line.  Packing the row
    into a struct keeps columns of any name apart from the new ones.
    """
    whole = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    keys = F.transform(F.arrays_zip(_line_keys(text).alias("line"), F.split(text, "\n", -1).alias("part")),
                       lambda each: F.struct(each["line"].alias("line"), (F.length(each["part"]) >= LONG_LINE_CHARS).alias("is_long")))
    page = F.struct(F.col("doc.doc_id").alias("doc_id"), F.xxhash64(text).alias("text_key"))
    pages = stored(whole.where(text != "").select(
        page.alias("page"), F.col(f"doc.{site_column}").alias("site"), F.size(_shingles(text)).alias("size"),
        F.array_distinct(F.filter(keys, lambda key: key["line"].isNotNull())).alias("lines")), "page_lines")
    lines = pages.select("page", "page.doc_id", "site", "size", F.inline("lines"))
    keepers = pages.select(F.col("page.doc_id").alias("first_doc"), F.col("page").alias("keeper"), F.col("size").alias("keeper_size")).distinct()
    removable = boilerplate_lines(lines, min_sites, long_min_sites).join(keepers, "first_doc")
    uses = stored(lines.join(removable, "line").where(~F.col("doc_id").eqNullSafe(F.col("first_doc"))).select("page", "line", "keeper", "size", "keeper_size").distinct(), "line_uses")
    is_same_text = F.col("page.text_key") == F.col("keeper.text_key")
    smaller, larger = F.least("size", "keeper_size"), F.greatest("size", "keeper_size")
    may_be_copy = ~is_same_text & (smaller > 0) & (100 * smaller >= PERCENT * larger)
    copies = _near_copies(uses.where(may_be_copy).select("page", "keeper").distinct(), whole.where(text != "").select(page.alias("page"), text.alias("text")))
    removed = stored(
        uses.join(copies.withColumn("is_copy", F.lit(True)), ["page", "keeper"], "left")
        .groupBy("page", "line").agg(F.max(F.coalesce("is_copy", is_same_text)).alias("is_copy")).where(~F.col("is_copy"))
        .groupBy(F.col("page.doc_id").alias("own_id"), F.col("page.text_key").alias("own_key")).agg(F.collect_set("line").alias("removed")), "removed_lines")
    touched, untouched = parted(whole, F.col("doc.doc_id"), removed.select("own_id"))
    is_own = F.col("doc.doc_id").eqNullSafe(F.col("own_id")) & (F.xxhash64(text) == F.col("own_key"))
    joined = touched.join(removed.hint("merge"), is_own, "left").unionByName(untouched, allowMissingColumns=True)
    parts = F.arrays_zip(F.split(text, "\n", -1).alias("line"), _line_keys(text).alias("key"))
    kept = F.filter(parts, lambda part: part["key"].isNull() | ~F.array_contains("removed", part["key"]))
    is_changed = F.col("removed").isNotNull()
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n", -1))).cast("long")
    return joined.select("doc", F.when(is_changed, kept).alias("kept")).select(
        "doc",
        F.when(F.col("kept").isNotNull(), F.array_join(F.transform("kept", lambda part: part["line"]), "\n")).otherwise(text).alias("text"),
        n_lines.alias("n_lines"),
        F.when(F.col("kept").isNotNull(), n_lines - F.size("kept")).otherwise(0).cast("long").alias("n_removed"),
    )
