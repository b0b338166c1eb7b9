"""Cached token counting, so that no text is encoded twice by the same tokenizer."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curate.defaults import MAX_BROADCAST_BYTES
from curate.llm.documents import doc_id, text
from curate.llm.tasks import Columns, map_texts
from curate.llm.tokenizer import BYTES_PER_ENCODING, Tokenizer
from curate.operators.joins import measure_size_bytes, salted_join
from curate.storage.location import Location, TemporaryFolder
from curate.storage.scratch import materialize, store, workspace


class TokenCache:
    """An append-only cache of token counts, keyed by tokenizer version and text digest. Directory layout::

    cache/tokenizer=<version>/counts-<unique>/part-....parquet
    """

    def __init__(self, root: Location) -> None:
        self.root = root

    def read(self, tokenizer: Tokenizer) -> DataFrame:
        """Read ``digest`` and ``n_tokens``. Concurrent runs may have written duplicate digests with the same count."""
        folder = self._folder(tokenizer)
        folder.create_folder()
        reader = self.root.spark.read.schema("digest binary, n_tokens long")
        return reader.option("recursiveFileLookup", True).parquet(folder.path)

    def append(self, tokenizer: Tokenizer, counts: DataFrame) -> None:
        """Append counts via a staging directory, so a failed run leaves no partial files in the cache."""
        staging_dir = TemporaryFolder(self.root, "_counts")
        store(counts, staging_dir / "rows")
        (staging_dir / "rows").move_to(
            self._folder(tokenizer) / staging_dir.name.removeprefix("_")
        )
        staging_dir.remove()

    def _folder(self, tokenizer: Tokenizer) -> Location:
        return self.root / f"tokenizer={tokenizer.version}"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: TokenCache,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, including duplicates, regardless of id.

    Null text is treated as empty, and ``normalise``, if given, is applied before counting. The cache is keyed by the
    content's SHA-256 digest and the tokenizer version. Each distinct cache miss is encoded once, in full, and added
    to the cache. If there are no misses, the texts are read only once and never shuffled.
    """
    content = normalise(text()) if normalise else text()
    texts = docs.select(doc_id(), content.alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digests = materialize(
        texts.select("doc_id", "digest", F.octet_length("text").alias("n_bytes")),
        "digests",
    )

    def count_batch_tokens(rows: pa.RecordBatch) -> Columns:
        return {"n_tokens": pc.list_value_length(tokenizer.encode(rows["text"]))}

    with workspace(docs.sparkSession, "misses") as folder:
        lookups = (
            digests.select("digest")
            .distinct()
            .join(cache.read(tokenizer), "digest", "left")
        )
        misses = store(
            lookups.filter(F.isnull("n_tokens")).select("digest"), folder / "rows"
        )
        if size_bytes := measure_size_bytes(misses):
            uncached = _deduplicate_by_digest(
                texts.select("digest", "text"),
                misses,
                size_bytes <= MAX_BROADCAST_BYTES,
            )
            cache.append(
                tokenizer,
                map_texts(
                    uncached,
                    count_batch_tokens,
                    "n_tokens long",
                    ["digest"],
                    BYTES_PER_ENCODING,
                ),
            )

    counts = (
        cache.read(tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return salted_join(digests, counts, "digest").select(
        "doc_id", F.col("n_bytes").cast("long"), "n_tokens"
    )


def _deduplicate_by_digest(
    texts: DataFrame, digests: DataFrame, fits_broadcast: bool
) -> DataFrame:
    """Return one text per digest in ``digests``. Map-side deduplication before the only shuffle prevents hot keys."""
    if fits_broadcast:
        return texts.join(F.broadcast(digests), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    return texts.dropDuplicates(["digest"]).join(digests.hint("merge"), "digest")
