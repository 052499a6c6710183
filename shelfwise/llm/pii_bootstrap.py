"""Find personal data: fixed formats first, then identifiers that stand where such data stands.

1. Fixed patterns find e-mail and IP addresses, card and phone numbers; these are the seeds.
2. The words around a seed make lexical patterns: one word before it, like "Tel:", two words
   before it, like "me at", and the word after it.
3. Patterns and the identifiers they stand by form a graph.  In each round a pattern's
   confidence is the mean confidence of its identifiers, and an identifier's is that of its
   best pattern; seeds keep confidence 1.
4. Identifiers of high confidence that no fixed pattern found are added, with the kind of
   seed that their pattern mostly stands by.  Besides single words these may be numbers
   written with spaces and addresses spelled out, like "jane at example dot org".

All steps are DataFrame expressions; the patterns cannot backtrack far, so very long texts are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import checkpointed, stored

KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring, confidence from which an identifier counts, and distinct identifiers and seeds a pattern needs.
ROUNDS, MIN_CONFIDENCE, MIN_SUPPORT, MIN_SEEDS = 3, 0.8, 5, 3
#: A possessive match from the start of a run equals the plain pattern's leftmost match and never scans a run twice.
_FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Characters without which a format cannot match.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Of all places of a single word, the share that identifiers must stand by: "Tel:" tells something, "and" does not.
MIN_WORD_SHARE = 0.5
#: What may be an identifier: words with a digit and at least six characters, digit groups between spaces, spelled-out addresses.
_CANDIDATES = (
    r"(?<![^\s])(?=[^\s]{6})[^\s0-9]*+[0-9][^\s]*+",
    r"(?<![^\s])[(]?[0-9][0-9().-]*+(?: [(]?[0-9][0-9().-]*+(?![^\s,;:!?]))++",
    r"(?i)(?<![^\s])[a-z0-9._%+-]++ [(\[]?at[)\]]? [a-z0-9-]++(?: [(\[]?dot[)\]]? [a-z0-9-]++)++",
)
#: Digits that a number written with spaces has at least.
_SPACED_DIGITS = 6
#: Characters on each side of an identifier in which its patterns are sought.
_CONTEXT = 60
_SPAN = "array<struct<start: long, place: int, stop: long, kind: string>>"


def _patterns(before: Column, after: Column) -> Column:
    """One word before, two words before and the word after, in lower case; ``_`` is the identifier's place."""
    one, two = F.regexp_extract(before, r"([^\s]+)\s*$", 1), F.regexp_extract(before, r"([^\s]+\s+[^\s]+)\s*$", 1)
    follows = F.regexp_extract(after, r"^[^\s]*\s+([^\s]+)", 1)
    ahead = lambda words: F.when(words != "", F.concat(F.lower(F.regexp_replace(words, r"\s+", " ")), F.lit(" _")))
    return F.array_compact(F.array(ahead(one), ahead(two), F.when(follows != "", F.concat(F.lit("_ "), F.lower(follows)))))


def _matches(text: Column, pattern: str, place: int) -> Column:
    """All matches in order: found text, characters since the last match, and the patterns around it."""
    def described(held: Column) -> Column:
        part = lambda name, at: F.coalesce(F.get(held[name], at), F.lit(""))

        def describe(found: Column, turn: Column) -> Column:
            # Words of the matches next to this one count as context too.
            before = F.concat(*(F.right(piece, F.lit(_CONTEXT)) for piece in (
                part("found", turn - 2), part("between", turn - 1), part("found", turn - 1), part("between", turn))))
            after = F.concat(*(F.left(piece, F.lit(_CONTEXT)) for piece in (part("between", turn + 1), part("found", turn + 1))))
            return F.struct(F.lit(place).alias("place"), turn.alias("turn"), found.alias("found"), F.length(part("between", turn)).alias("gap"),
                            _patterns(F.right(before, F.lit(_CONTEXT)), F.left(after, F.lit(_CONTEXT))).alias("patterns"))

        return F.transform(held["found"], describe)

    # As the only element of an array, the matches are computed once and not for every one of them.
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    return F.transform(F.array(parts), described)[0]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, place: total + F.when(
        place % 2 == 1, F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
    ).otherwise((2 * F.substring(F.reverse(digits), place, F.lit(1)).cast("int")) % 10 + F.floor(F.substring(F.reverse(digits), place, F.lit(1)).cast("int") / 5).cast("int"))) % 10 == 0


def _is_valid(place: Column, found: Column) -> Column:
    """The check of each kind: at most 255 in each part of an IP address, 12 to 19 digits that pass Luhn's test, 9 to 15 digits."""
    count = F.length(_digits(found))
    parts = F.transform(F.split(found, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    is_address = F.forall(parts, lambda part: (F.length(part) <= 3) & (F.concat(F.lit("0"), F.right(part, F.lit(3))).cast("int") <= 255))
    return (F.when(place == KINDS.index("ip"), is_address)
            .when(place == KINDS.index("card"), F.when(count.between(12, 19), _passes_luhn(_digits(found))).otherwise(False))
            .when(place == KINDS.index("phone"), count.between(9, 15))
            .when(place == len(KINDS) + 1, count >= _SPACED_DIGITS).otherwise(True))


def _telling(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """``patterns`` (pattern, uses, more) without single words that mostly stand elsewhere in the texts."""
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).groupBy("word").agg(F.count("*").alias("places"))
    word = F.regexp_replace("pattern", "^_ | _$", "")  # two words never equal one
    return patterns.withColumn("word", word).join(words, "word", "left").where(
        F.col("places").isNull() | (F.col("uses") >= MIN_WORD_SHARE * F.col("places"))).drop("word", "places")


def _pattern_kinds(uses: DataFrame, texts: DataFrame) -> DataFrame:
    """Score the graph of ``uses`` (pattern, identifier, kind; kind null for no seed): (pattern, identifier, new_kind, pattern_trust) to add."""
    edges = uses.groupBy("pattern", "identifier").agg(F.max("kind").alias("kind"), F.count("*").alias("uses"))
    sizes = edges.groupBy("pattern").agg(F.sum("uses").alias("uses"), F.count("*").alias("identifiers"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("pattern_kind"))
    # Patterns without enough seeds can never qualify; leaving them out keeps the graph small.
    fitting = stored(sizes.where((F.col("identifiers") >= MIN_SUPPORT) & (F.col("seeds") >= MIN_SEEDS)), "pattern_sizes")
    graph = stored(edges.drop("uses").join(_telling(fitting, texts), "pattern"), "pattern_graph")
    seeds = F.when(F.col("kind").isNotNull(), 1.0)
    trust = graph.select("identifier", F.coalesce(seeds, F.lit(0.0)).alias("trust")).groupBy("identifier").agg(F.max("trust").alias("trust"))
    for _ in range(ROUNDS):
        patterns = graph.join(trust, "identifier").groupBy("pattern").agg(F.avg("trust").alias("pattern_trust"))
        scored = graph.join(patterns, "pattern")
        trust = checkpointed(scored.groupBy("identifier").agg(F.max(F.coalesce(seeds, "pattern_trust")).alias("trust")))
    return (graph.join(patterns.where(F.col("pattern_trust") >= MIN_CONFIDENCE), "pattern").where("kind is null")
            .select("pattern", "identifier", F.col("pattern_kind").alias("new_kind"), "pattern_trust"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans), one row per row of ``docs``: fixed-format spans, and all spans with the discovered ones.

    Both are arrays of (start, place, stop, kind) in order, in code points with the end
    exclusive.  Null and empty texts have none.  Rows that repeat an id and text get the same spans.
    """
    text = F.col("text")
    none = F.array().cast("array<struct<place: int, turn: int, found: string, gap: int, patterns: array<string>>>")
    listed = [F.when(text.contains(_NEEDS[kind]), _matches(text, _FORMATS[kind], place)).otherwise(none) for place, kind in enumerate(KINDS)]
    listed += [_matches(text, pattern, place) for place, pattern in enumerate(_CANDIDATES, len(KINDS))]
    row = ["doc_id", "text_key"]
    found = stored(
        docs.where("text != ''").select("doc_id", F.xxhash64("text").alias("text_key"), F.concat(*listed).alias("found"))
        .where(F.size("found") > 0), "identifier_candidates")
    # Places in a text are running sums over its matches of one kind, in order.
    so_far = Window.partitionBy(*row, "place").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap").cast("long") + F.length("found")).over(so_far)
    spans = found.dropDuplicates(row).select(*row, F.inline("found")).withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("found"))
    is_fixed = F.col("place") < len(KINDS)
    spans = spans.where(_is_valid(F.col("place"), F.col("found")))
    # A candidate that overlaps a fixed span is no discovery: one may start before it and reach into it, or start inside it.
    earlier = Window.partitionBy(*row).orderBy("start", "place").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*row).orderBy(F.desc("start"), F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    reached, ahead = F.max(F.when(is_fixed, F.col("stop"))).over(earlier), F.min(F.when(is_fixed, F.col("start"))).over(later)
    spans = stored(
        spans.withColumns({"reached": reached, "ahead": ahead})
        .where(is_fixed | ((F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("ahead", "stop") >= F.col("stop"))))
        .select(*row, "place", "start", "stop", F.col("found").alias("identifier"), "patterns"), "identifier_spans")

    kind_of = lambda place: F.element_at(F.array(*map(F.lit, KINDS)), F.col(place) + 1)
    uses = spans.withColumn("kind", F.when(is_fixed, F.col("place"))).withColumn("pattern", F.explode("patterns"))
    news = _pattern_kinds(uses.select("pattern", "identifier", "kind"), docs.select("text"))
    base = spans.where(is_fixed).select(*row, F.lit(True).alias("is_base"), "start", "place", "stop")
    # The most trusted pattern tells the kind; of candidates that overlap, the first and longest counts.
    added = uses.where("kind is null").join(news, ["pattern", "identifier"]).groupBy(*row, "start", "stop").agg(
        F.max(F.struct("pattern_trust", "new_kind"))["new_kind"].alias("place"))
    before = Window.partitionBy(*row).orderBy("start", F.desc("stop")).rowsBetween(Window.unboundedPreceding, -1)
    added = added.withColumn("covered", F.max("stop").over(before)).where("covered is null or covered <= start").select(
        *row, F.lit(False).alias("is_base"), "start", "place", "stop")
    span = F.struct("start", "place", "stop", kind_of("place").alias("kind"))
    listed_spans = base.unionByName(added).groupBy(*row).agg(
        F.array_sort(F.collect_list(F.when(F.col("is_base"), span))).alias("base"), F.array_sort(F.collect_list(span)).alias("spans"))
    own = docs.select("doc_id", F.xxhash64("text").alias("own_key"))
    listed_spans = listed_spans.withColumnRenamed("doc_id", "span_id")
    joined = own.join(listed_spans, F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("own_key") == F.col("text_key")), "left")
    return joined.select("doc_id", *(F.coalesce(F.col(name).cast(_SPAN), F.array().cast(_SPAN)).alias(name) for name in ("base", "spans")))


def span_list(spans: Column | str) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")
