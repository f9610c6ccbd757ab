"""Checksums for comparing two tokenizations of a corpus without transferring the token ids."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def with_digests(round_trip: Column, keep_ids: bool = False) -> Column:
    """Reduce a round trip to n_tokens, ids_sha256 (of little-endian uint32) and decoded_sha256.

    Spark runs this in the same Python worker as the round trip, so the tokens never reach the JVM.
    """

    def digest(batch: pa.Array) -> pa.Array:
        ids, decoded = batch.flatten()
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids
            ],
            "decoded_sha256": [
                sha256(text.as_buffer()).hexdigest() for text in decoded
            ],
        } | ({"ids": ids} if keep_ids else {})
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    digest_schema = "n_tokens: long, ids_sha256: string, decoded_sha256: string"
    return_type = (
        f"struct<{digest_schema}, ids: array<int>>"
        if keep_ids
        else f"struct<{digest_schema}>"
    )
    return F.arrow_udf(digest, return_type)(round_trip)
