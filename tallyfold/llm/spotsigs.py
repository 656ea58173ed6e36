"""SpotSigs fingerprints, built from the chains of content words that follow stopwords.

Stopwords are frequent in prose and rare in menus and banners, so the signatures capture a page's
main content rather than its boilerplate. See Theobald, Siddharth and Paepcke, "SpotSigs: robust
and efficient near duplicate detection in large web collections" (2008).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.batches import list_array, map_texts, sorted_distinct
from tallyfold.llm.words import Words, chain

SIMILARITY_THRESHOLD = 0.8
SIGNATURE_BITS = 40

# Articles, auxiliary verbs, conjunctions and prepositions of English, German, French and Spanish.
STOPWORDS = """
    a an the is are was were be been has have had do does did will can
    and or that this it of to in on for with as by at from
    der die das den dem des ein eine einen ist sind war hat wird
    und oder nicht zu von mit auf im für
    le la les un une du est sont et ou que qui pas de dans pour sur avec en
    el los las una es son y no se su del con por para
"""

_SIGNATURES_SCHEMA = "array<bigint>"


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures: an anchor plus ``chain_length`` content words, ``distance`` apart.

    Content words are all words not in ``anchors``. Case and punctuation are ignored, and chains
    are truncated at the end of the text. If the proportion of anchors in a text is below
    ``min_anchor_share``, as in unsupported languages, every word is treated as an anchor so that
    the text still gets a distinctive fingerprint.
    """

    anchors: str = STOPWORDS
    distance: int = 1
    chain_length: int = 3
    min_anchor_share: float = 0.05

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct signature hashes in ascending order."""
        words = Words(texts)
        word_hashes = words.hashes()
        text_ids = words.text_of
        is_anchor = np.isin(word_hashes, Words(pa.array([self.anchors])).hashes())
        anchor_surplus = np.bincount(
            text_ids, is_anchor - self.min_anchor_share, len(texts)
        )
        anchor_indices = np.flatnonzero(is_anchor | (anchor_surplus < 0)[text_ids])

        # Append a sentinel content word that belongs to no text, to terminate the final chains.
        content = np.append(word_hashes[~is_anchor], np.uint64(0))
        content_rows = np.append(text_ids[~is_anchor], -1)
        last_content_idx = np.cumsum(~is_anchor)[anchor_indices] - 1
        hashes = word_hashes[anchor_indices]
        anchor_rows = text_ids[anchor_indices]
        for step in range(1, self.chain_length + 1):
            idx = np.minimum(last_content_idx + step * self.distance, len(content) - 1)
            hashes = np.where(
                content_rows[idx] == anchor_rows, chain(hashes, content[idx]), hashes
            )

        truncated_hashes = (hashes >> (64 - SIGNATURE_BITS)).astype(np.int64)
        packed_keys = sorted_distinct(anchor_rows << SIGNATURE_BITS | truncated_hashes)
        offsets = np.searchsorted(
            packed_keys, np.arange(len(texts) + 1) << SIGNATURE_BITS
        )
        return list_array(packed_keys & ((1 << SIGNATURE_BITS) - 1), offsets)

    def of(self, text: Column | str) -> Column:
        """Return a text column's fingerprint: a signature array, empty for text with no words."""
        return map_texts(text, self.signatures, _SIGNATURES_SCHEMA)


def with_signatures(
    documents: DataFrame, extractor: SpotSigs = SpotSigs(), text: str = "text"
) -> DataFrame:
    """Add a ``signatures`` array computed only from the row's full text.

    Null and empty texts have no signatures. All rows, including duplicates, and all other columns
    are preserved; empty input gives empty output.
    """
    return documents.withColumn("signatures", extractor.of(text))


def length_partition(size: Column, threshold: float = SIMILARITY_THRESHOLD) -> Column:
    """Return the length partition for a set size.

    Sets with a similarity of at least ``threshold`` fall in the same or adjacent partitions.
    """
    log_width = max(-math.log(threshold), 0.01) * (1 + 1e-9)
    return F.floor(F.log(F.greatest(size, F.lit(1))) / log_width).cast("int")


def passes_length_filter(
    left_size: Column, right_size: Column, threshold: float
) -> Column:
    """Check whether sets of these sizes can reach a Jaccard similarity of ``threshold``."""
    return (
        F.least(left_size, right_size)
        >= F.greatest(left_size, right_size) * threshold - 1e-9
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Pairs that fail the length filter for ``threshold`` are not compared and return null.
    """
    sizes = F.size(left), F.size(right)

    def jaccard(overlap: Column) -> Column:
        return F.coalesce(
            F.try_divide(overlap, sizes[0] + sizes[1] - overlap), F.lit(1.0)
        )

    # Wrap the intersection size in an array so that it is evaluated once despite being used twice.
    similarity = F.transform(F.array(F.size(F.array_intersect(left, right))), jaccard)[
        0
    ]
    return F.when(passes_length_filter(*sizes, threshold), similarity)
