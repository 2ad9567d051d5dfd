"""T5-style span corruption: replace random token spans with sentinel tokens and use the spans as the target."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.hashing import seeded_hash

SENTINEL_TOKEN_FORMAT = "<extra_id_%d>"
EOS_TOKEN = "</s>"

_POSITION_BITS = 24


def _random_span_boundaries(
    num_tokens: int, num_spans: int, row_seed: Column
) -> Column:
    """Uniformly sample the boundaries, from 0 to ``num_tokens``, of ``num_spans`` non-empty spans.

    Each interior position is packed into the low bits of a hash, and the smallest hashes are selected.
    """
    mask = (1 << _POSITION_BITS) - 1
    seeds = F.array_repeat(row_seed, num_tokens - 1)
    ranked = F.sort_array(
        F.transform(
            seeds,
            lambda seed, index: F.xxhash64(seed, index).bitwiseAND(~mask) + index + 1,
        )
    )
    split_points = F.transform(
        F.slice(ranked, 1, num_spans - 1),
        lambda packed: packed.bitwiseAND(mask).cast("int"),
    )
    return F.sort_array(F.concat(F.lit([0, num_tokens]), split_points))


@dataclass(frozen=True)
class SpanCorruption:
    """Masks ``hidden`` tokens across ``spans`` spans in each block of ``block_length`` tokens."""

    block_length: int
    hidden: int
    spans: int

    @classmethod
    def for_inputs(
        cls, input_length: int = 512, hidden_share: float = 0.15, mean_span: float = 3
    ) -> "SpanCorruption":
        """Return the configuration for the longest block that has ``input_length`` tokens after corruption."""
        if not (0 < hidden_share < 1 and mean_span >= 1 and input_length >= 3):
            raise ValueError(
                "the share must lie between 0 and 1, spans hold a token at least, and inputs three"
            )

        def build_config(length: int) -> "SpanCorruption":
            num_masked = min(max(round(length * hidden_share), 1), length - 1)
            return cls(
                length,
                num_masked,
                min(max(round(num_masked / mean_span), 1), length - num_masked),
            )

        config = build_config(
            next(
                length
                for length in count(2)
                if build_config(length + 1).input_length > input_length
            )
        )
        if config.input_length != input_length:
            raise ValueError(
                f"no block gives inputs of exactly {input_length} tokens with these settings"
            )
        return config

    @property
    def input_length(self) -> int:
        return self.block_length - self.hidden + self.spans + 1

    @property
    def target_length(self) -> int:
        return self.hidden + self.spans + 1

    def apply(
        self, blocks_df: DataFrame, tokens_col: str, id_cols: Sequence[str], seed: int
    ) -> DataFrame:
        """Replace ``tokens_col`` with ``input_tokens`` and ``target_tokens``.

        Unmasked and masked spans alternate, starting with an unmasked span. Span boundaries are
        deterministic given ``id_cols`` and ``seed``. The job fails if a block's length is not ``block_length``.
        """
        unmasked_offsets = F.col("_kept")
        masked_offsets = F.col("_hidden")

        def slice_tokens(start: Column, stop: Column) -> Column:
            return F.slice(tokens_col, start + 1, stop - start)

        def get_sentinel(span: Column) -> Column:
            return F.array(
                F.get(
                    F.lit(
                        [SENTINEL_TOKEN_FORMAT % index for index in range(self.spans)]
                    ),
                    span,
                )
            )

        def build_input_span(span: Column) -> Column:
            return F.concat(
                slice_tokens(
                    unmasked_offsets[span] + masked_offsets[span],
                    unmasked_offsets[span + 1] + masked_offsets[span],
                ),
                get_sentinel(span),
            )

        def build_target_span(span: Column) -> Column:
            stop = F.when(
                span < self.spans - 1,
                unmasked_offsets[span + 1] + masked_offsets[span + 1],
            ).otherwise(F.size(tokens_col))
            return F.concat(
                get_sentinel(span),
                slice_tokens(unmasked_offsets[span + 1] + masked_offsets[span], stop),
            )

        def validate_length(name: str, length: int) -> Column:
            error = F.raise_error(f"{name} does not have {length} tokens")
            return F.when(F.size(name) == length, F.col(name)).otherwise(error)

        span_indices = F.sequence(F.lit(0), F.lit(self.spans - 1))
        token_counts = {
            "_kept": self.block_length - self.hidden,
            "_hidden": self.hidden,
        }
        boundaries = {
            name: _random_span_boundaries(
                token_counts[name], self.spans, seeded_hash(f"{name}{seed}", *id_cols)
            )
            for name in token_counts
        }
        builders = {
            "input_tokens": build_input_span,
            "target_tokens": build_target_span,
        }
        sequences = {
            name: F.array_append(
                F.flatten(F.transform(span_indices, builder)), EOS_TOKEN
            )
            for name, builder in builders.items()
        }
        validated = dict(
            zip(
                builders,
                map(validate_length, builders, (self.input_length, self.target_length)),
            )
        )
        return (
            blocks_df.withColumns(boundaries)
            .withColumns(sequences)
            .withColumns(validated)
            .drop(tokens_col, *boundaries)
        )
