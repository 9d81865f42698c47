"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Texts are tokenised into words, ignoring case and punctuation, and converted to templates in which each number, name
and unit is a typed slot. Documents are joined to items on hashed template windows, and the matches are aligned.
An alignment counts if its slot substitutions are consistent: a value repeated in the item always has the same
replacement, and distinct names stay distinct. Only built-in Spark expressions are used.

A document's "quotation" is the set of windows it shares with the benchmark. Each distinct quotation is aligned once
with each distinct item, so an instruction shared by many items and many documents does not cause a join explosion.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bit_xor,
    bool_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    contains,
    count,
    exists,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyroom.llm.columns import (
    join_on_key_expression,
    document_key,
    let,
    text_or_empty,
)
from tallyroom.operators.joins import lookup_join
from tallyroom.sources.scratch import materialize

WINDOW_WORDS = 8

# A document leaks an item if it contains at least this many of the item's words, or this fraction of a short item.
MIN_LEAKED_WORDS = 13
MIN_LEAKED_FRACTION = 0.8

# A window with fewer words outside its slots would match any list of names or numbers, so it must match literally.
MIN_FIXED_WORDS = 4

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
# Symbols count as units in any position; unit words count only after a number.
UNIT_SYMBOLS = "%°$€£¥₹"
UNIT_ABBREVIATIONS = "mm cm m km ft yd mi mg g kg lb lbs oz ml l ms s sec min h hr mph kph usd eur gbp".split()
UNIT_NAMES = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ounce pound "
    "ton tonne liter litre gallon cup second minute hour day week month year cent dollar euro rupee degree"
).split()
UNIT_WORDS = [*UNIT_ABBREVIATIONS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
UNIT_WORDS += "inch inches foot feet percent yen".split()

_WORD_PATTERN = rf"[\p{{L}}\p{{M}}]+|[0-9]+(?:[.,][0-9]+)*+|[{UNIT_SYMBOLS}]"

# Templates encode each fixed word as its hash and each slot as one of these type codes.
_NUMBER, _UNIT, _NAME = _SLOTS = (1, 2, 3)
_TEMPLATE_COLUMNS = ("template", "caseless")

# The Bloom filter has at most 2 ** _BLOOM_INDEX_BITS rows of 16 bytes each, regardless of benchmark size.
_BLOOM_INDEX_BITS = 21


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``contaminated`` and ``n_items``, the number of leaked ``benchmark`` items (``item_id``, ``text``).

    ``item_id``, ``leaked_words`` and ``reparameterised`` describe the largest leak, with ties broken by smallest id,
    and are null for a clean document. An item shorter than a window is matched in full. A window with fewer than
    ``MIN_FIXED_WORDS`` words besides numbers and units is matched verbatim. Items without words match nothing.
    Null and empty documents are clean, duplicate documents get the same result, and a duplicate item counts once.
    Texts may be of any length, and empty input gives empty output. Other columns pass through unless they share a
    name with an output column.
    """
    docs_with_leaks = join_on_key_expression(
        docs, document_key(), _find_leaks_by_document(docs, benchmark, window_words)
    )
    return docs_with_leaks.withColumns(
        {"contaminated": isnotnull("n_items"), "n_items": zeroifnull("n_items")}
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that ``detect_contamination`` does not flag, with their original columns."""
    return join_on_key_expression(
        docs,
        document_key(),
        _find_leaks_by_document(docs, benchmark, window_words).select("key"),
        "anti",
    )


def _find_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    benchmark_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    width_stats = (
        benchmark_windows.groupBy("width")
        .agg(bool_or("literal").alias("literal"))
        .collect()
    )
    widths = [row.width for row in width_stats] or [window_words]
    form_columns = (
        (*_TEMPLATE_COLUMNS, "words")
        if any(row.literal for row in width_stats)
        else _TEMPLATE_COLUMNS
    )
    normalised_docs = docs.select(document_key().alias("key"), _canonical_forms())
    doc_windows = _build_hashed_windows(
        normalised_docs.withColumn("width", explode(lit(widths))), form_columns
    )
    candidates = materialize(
        _apply_bloom_filter(doc_windows, benchmark_windows).select(
            "key", "window", "at", _window_slice("words").alias("found")
        )
    )
    hits = materialize(
        _add_quotation_digest(
            lookup_join(
                candidates,
                benchmark_windows.select("window").distinct(),
                "window",
                "semi",
            )
        )
    )
    matches = lookup_join(
        hits.drop("key").distinct(),
        benchmark_windows.drop("width", "literal"),
        "window",
    )
    doc_quotations = hits.select("key", "quotation").distinct()
    return materialize(
        lookup_join(
            doc_quotations, materialize(_find_leaks_by_quotation(matches)), "quotation"
        ).drop("quotation")
    )


def _add_quotation_digest(hits: DataFrame) -> DataFrame:
    """Make ``at`` relative to each document's first hit, and add ``quotation``, a 128-bit digest of all its hits."""
    by_document = Window.partitionBy("key")
    relative_hits = hits.distinct().withColumn(
        "at", col("at") - F.min("at").over(by_document)
    )
    digest_halves = (
        bit_xor(xxhash64(lit(seed), "window", "at", "found")).over(by_document)
        for seed in range(2)
    )
    return relative_hits.withColumn("quotation", struct(*digest_halves))


def _find_leaks_by_quotation(matches: DataFrame) -> DataFrame:
    leaks = _count_leaked_words(matches).filter(
        col("leaked_words")
        >= least(lit(MIN_LEAKED_WORDS), MIN_LEAKED_FRACTION * col("item.n_words"))
    )
    largest_leak = F.min(
        struct(-col("leaked_words"), "item.item_id", "leaked_words", "reparameterised")
    )
    summary = leaks.groupBy("quotation").agg(
        F.sum("item.n_ids").alias("n_items"), largest_leak.alias("leak")
    )
    return summary.select(
        "quotation",
        "n_items",
        "leak.item_id",
        "leak.leaked_words",
        "leak.reparameterised",
    )


def _canonical_forms() -> Column:
    """Generate three equal-length arrays from ``text``: ``words``, ``template`` and the ``caseless`` template.

    Any capitalised word is treated as a name. The caseless template has no name slots, so it is case-insensitive.
    """

    def is_number(word: Column) -> Column:
        return F.ascii(word).between(ord("0"), ord("9")) | word.isin(
            *map(str.upper, NUMBER_WORDS)
        )

    def build_caseless_template(words: Column) -> Column:
        return transform(
            words,
            lambda word, index: when(is_number(word), _NUMBER)
            .when(
                word.isin(*map(str.upper, UNIT_WORDS))
                & is_number(get(words, index - 1)),
                _UNIT,
            )
            .when(contains(lit(UNIT_SYMBOLS), word), _UNIT)
            .otherwise(xxhash64(word)),
        )

    def build_forms(raw_words: Column, words: Column, caseless: Column) -> Column:
        def mask_name(word: Column, code: Column) -> Column:
            is_name = (
                ~F.ascii(word).between(ord("a"), ord("z"))
                & word.rlike(r"^\p{Lu}.*\p{Ll}")
                & ~code.isin(*_SLOTS)
            )
            return when(is_name, _NAME).otherwise(code)

        template = zip_with(raw_words, caseless, mask_name)
        return struct(
            words.alias("words"), template.alias("template"), caseless.alias("caseless")
        )

    def normalise(raw_words: Column) -> Column:
        upper_words = transform(raw_words, lambda word: upper(word))
        return let(
            upper_words,
            lambda words: let(
                build_caseless_template(words),
                lambda caseless: build_forms(raw_words, words, caseless),
            ),
        )

    return inline(
        array(
            let(regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0), normalise)
        )
    )


def _build_hashed_windows(texts: DataFrame, form_columns: tuple[str, ...]) -> DataFrame:
    """Explode to one row per position ``at`` and form, with ``window`` holding the hash of ``width`` words."""
    last_start = size("words") - col("width") + 1
    with_positions = texts.withColumn(
        "at", explode(when(last_start >= 1, sequence(lit(1), last_start)))
    )
    return with_positions.withColumn(
        "window", explode(array(*map(_window_hash, form_columns)))
    )


def _window_slice(name: str) -> Column:
    return F.slice(name, col("at"), col("width"))


def _window_hash(name: str) -> Column:
    return xxhash64(_window_slice(name))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the hashed windows of each distinct item, using the smallest id if an item has several.

    A window with too few fixed words is marked ``literal`` and hashed on its words instead of a template.
    """
    normalised_items = benchmark.select("item_id", _canonical_forms()).distinct()
    distinct_items = normalised_items.groupBy("words", "template", "caseless").agg(
        F.min("item_id").alias("item_id"), count("*").alias("n_ids")
    )
    item = struct(
        "item_id",
        "n_ids",
        xxhash64("words").alias("wording"),
        size("words").alias("n_words"),
    )
    with_width = distinct_items.withColumn(
        "width", least(size("words"), lit(window_words))
    )
    windows = _build_hashed_windows(
        with_width.filter(col("width") > 0), _TEMPLATE_COLUMNS
    )
    is_caseless = col("window") == _window_hash("caseless")
    codes = when(is_caseless, _window_slice("caseless")).otherwise(
        _window_slice("template")
    )
    is_literal = (
        size(F.filter(codes, lambda code: ~code.isin(*_SLOTS))) < MIN_FIXED_WORDS
    )
    return (
        windows.withColumn("literal", is_literal)
        .select(
            when(col("literal"), _window_hash("words"))
            .otherwise(col("window"))
            .alias("window"),
            "literal",
            "width",
            item.alias("item"),
            col("at").alias("item_at"),
            _window_slice("template").alias("code"),
            _window_slice("words").alias("original"),
        )
        .distinct()
    )


def _apply_bloom_filter(
    doc_windows: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Drop nearly all non-matching windows during the scan, using a Bloom filter with 64-bit blocks."""
    block = shiftrightunsigned("window", 64 - _BLOOM_INDEX_BITS)
    bit_mask = expr(
        "shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftright(window, 6) & 63))"
    )
    bloom_filter = benchmark_windows.groupBy(block.alias("block")).agg(
        bit_or(bit_mask).alias("bits")
    )
    may_match = (block == col("block")) & (col("bits").bitwiseAND(bit_mask) == bit_mask)
    return doc_windows.join(broadcast(bloom_filter), may_match, "semi")


def _count_leaked_words(matches: DataFrame) -> DataFrame:
    """For each quotation and item, count the item's words covered by verbatim windows or consistent alignments.

    The count is capped at the number of matched document words, so a phrase repeated only in the item counts once.
    """
    word_pairs = matches.select(
        "quotation",
        "item",
        "item_at",
        (col("at") - col("item_at")).alias("shift"),
        (col("found") == col("original")).alias("verbatim"),
        posexplode(arrays_zip("code", "original", "found")).alias("offset", "word"),
    )
    item_position = col("item_at") + col("offset")
    # An alignment contains each word of the item at most once, which bounds the size of these sets.
    alignments = word_pairs.groupBy("quotation", "item", "shift").agg(
        collect_set(item_position).alias("places"),
        collect_set(when(col("verbatim"), item_position)).alias("verbatim_places"),
        collect_set(when(col("word.code").isin(*_SLOTS), col("word"))).alias("slots"),
    )
    is_consistent = _has_consistent_substitutions(col("slots"))
    leaked_positions = alignments.select(
        "quotation",
        "item",
        "shift",
        (
            is_consistent
            & exists("slots", lambda slot: slot["original"] != slot["found"])
        ).alias("changed"),
        explode(
            when(is_consistent, col("places")).otherwise(col("verbatim_places"))
        ).alias("place"),
    )
    item_word_count, doc_word_count = (
        size(collect_set(pos)) for pos in (col("place"), col("place") + col("shift"))
    )
    return leaked_positions.groupBy("quotation", "item").agg(
        least(item_word_count, doc_word_count).alias("leaked_words"),
        bool_or("changed").alias("reparameterised"),
    )


def _has_consistent_substitutions(slots: Column) -> Column:
    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    originals = transform(
        slots, lambda slot: concat_ws(" ", slot["code"], slot["original"])
    )
    return all_distinct(originals) & all_distinct(
        F.filter(slots, lambda slot: slot["code"] == _NAME)["found"]
    )
