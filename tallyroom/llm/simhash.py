"""Near-duplicate detection by SimHash (Charikar, 2002).

Texts are read once and only their fingerprints are shuffled. Fingerprints are deduplicated before the search, so
any number of exact duplicates is processed as a single value.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from tallyroom.functions.names import make_unique_column_name
from tallyroom.llm.columns import document_key, text_or_empty
from tallyroom.llm.covering import find_near_duplicate_edges
from tallyroom.llm.tasks import with_arrow_columns
from tallyroom.operators.components import connected_components
from tallyroom.operators.joins import lookup_join
from tallyroom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000
_EDGES_PER_TASK = 20_000


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A to Z are lower-cased and only
    ASCII whitespace separates words. A text shorter than a shingle is treated as one shingle, and a text without
    words has the fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    id in the connected component, and is null only if all its ids are. Null and empty texts have the fingerprint 0
    and are matched like any other. Texts may be of any length, duplicate rows are preserved, empty input gives empty
    output, and other columns are ignored.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    grouped = lookup_join(
        fingerprints,
        _select_group_representatives(fingerprints, max_distance),
        "fingerprint",
    )
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the one with the smallest id, nulls last.

    Groups are defined as in ``find_near_duplicate_groups``. Ties on id are broken by a hash of the text; if that
    also ties, an arbitrary row is kept.
    """
    representatives = _select_group_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    ).select(col("leader").alias("key"))
    join_key, row_num_col = (
        make_unique_column_name(name, *docs.columns) for name in ("_key", "_copy")
    )
    # Spark keeps only the first row per key in each task before this shuffle, and the join needs no further shuffle.
    row_number = F.row_number().over(Window.partitionBy(join_key).orderBy(join_key))
    numbered = docs.withColumn(join_key, document_key()).withColumn(
        row_num_col, row_number
    )
    return (
        numbered.filter(col(row_num_col) == 1)
        .join(materialize(representatives.distinct()).toDF(join_key), join_key, "semi")
        .drop(join_key, row_num_col)
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ]

    keyed = docs.select(document_key().alias("key"), "text")
    return materialize(
        with_arrow_columns(
            keyed,
            fingerprint_batch,
            "fingerprint bigint",
            text_or_empty().cast("binary"),
        ).drop("text")
    )


def _select_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of its group's representative document."""
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        ),
        _EDGES_PER_TASK,
    )
    members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("eldest"))
    joined = distinct_fingerprints.join(
        lookup_join(members, representatives, "component").select(
            "fingerprint", "eldest"
        ),
        "fingerprint",
        "left",
    )
    return materialize(
        joined.select("fingerprint", coalesce("eldest", "first")["key"].alias("leader"))
    )
