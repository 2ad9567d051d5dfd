"""Product quantisation (Jégou et al., 2011): compress a vector to one byte per subvector."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.models.arrays import to_lists, to_matrix
from lakewright.models.centres import fit_centres, nearest_centre
from lakewright.models.search import topk_exact
from lakewright.session import map_concurrently
from lakewright.storage.filesystem import load_arrays, save_arrays
from lakewright.storage.scratch import materialize


@dataclass(frozen=True)
class ProductQuantiser:
    """Product quantiser with one codebook per contiguous, equal-length subvector."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector: str,
        size: int,
        num_subvectors: int = 8,
        entries: int = 256,
        seed: int = 42,
    ) -> "ProductQuantiser":
        """Train the codebooks concurrently. Subvectors are deduplicated so repeats cannot dominate a codebook."""
        if size % num_subvectors:
            raise ValueError(
                f"vectors of {size} numbers cannot be cut into {num_subvectors} equal pieces"
            )
        sub_dim = size // num_subvectors
        subvectors = F.array(
            *[F.slice(vector, start + 1, sub_dim) for start in range(0, size, sub_dim)]
        )
        distinct_df = materialize(
            df.select(F.posexplode(subvectors).alias("position", "piece")).distinct()
        )
        if distinct_df.isEmpty():
            return cls([np.zeros((1, sub_dim), np.float32)] * num_subvectors)

        def fit_codebook(position: int) -> np.ndarray:
            subspace_df = distinct_df.filter(F.col("position") == position)
            return fit_centres(
                subspace_df, "piece", entries, seed, iterations=6
            ).astype(np.float32)

        return cls(
            map_concurrently(df.sparkSession, fit_codebook, range(num_subvectors))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(
            spark,
            path,
            {
                str(position): codebook
                for position, codebook in enumerate(self.codebooks)
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProductQuantiser":
        saved = load_arrays(spark, path)
        return cls([saved[str(position)] for position in range(len(saved))])

    def encode(self, vector: ColumnOrName) -> Column:
        """Encode each subvector as the index of its nearest codebook entry."""
        codebooks = [codebook.astype(np.float64) for codebook in self.codebooks]

        @F.arrow_udf("array<int>")
        def encode_batch(batch: pa.Array) -> pa.Array:
            subvectors = np.split(to_matrix(batch), len(codebooks), axis=1)
            return to_lists(
                np.column_stack(
                    [
                        nearest_centre(x, codebook)
                        for x, codebook in zip(subvectors, codebooks)
                    ]
                )
            )

        return encode_batch(as_column(vector))

    def encode_bytes(self, vector: ColumnOrName) -> Column:
        """Encode a vector as signed bytes for storage. :meth:`decode` accepts both signed and unsigned codes."""
        return F.transform(
            self.encode(vector), lambda code: ((code + 128) % 256 - 128).cast("tinyint")
        )

    def rebuild(self, codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode an Arrow batch of codes into a matrix with one reconstructed vector per row."""
        code_matrix = to_matrix(codes).astype(int).reshape(-1, len(self.codebooks))
        subspace_codes = np.where(code_matrix < 0, code_matrix + 256, code_matrix).T
        return np.hstack(
            [
                codebook[indices]
                for codebook, indices in zip(self.codebooks, subspace_codes)
            ]
        )

    def decode(self, codes: ColumnOrName) -> Column:
        """Reconstruct a vector by concatenating the codebook entries for its codes."""

        @F.arrow_udf("array<float>")
        def decode_batch(batch: pa.Array) -> pa.Array:
            return to_lists(self.rebuild(batch))

        return decode_batch(as_column(codes))

    def search(self, queries: DataFrame, encoded_df: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` by approximate inner product from a DataFrame of ``id`` and ``codes``."""
        return topk_exact(
            queries,
            encoded_df.select("id", self.decode("codes").alias("vector")),
            k,
            "inner_product",
        )
