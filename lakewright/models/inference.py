"""Run batch inference on a DataFrame with any model."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import as_columns

# Takes a batch of rows and returns one prediction per row.
Model = Callable[[pd.DataFrame], Sequence[object]]


def batch_infer(
    df: DataFrame,
    load_model: Callable[[], Model],
    input_cols: Sequence[str],
    output_col: str,
    output_type: str,
    batch_size: int = 1_024,
) -> DataFrame:
    """Add predictions as ``output_col``. Each task loads the model once and runs batches of up to ``batch_size``."""

    @F.pandas_udf(output_type)
    def predict(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = load_model()
        for chunk in chunks:
            batches = (
                chunk.iloc[start : start + batch_size]
                for start in range(0, len(chunk), batch_size)
            )
            yield pd.Series(
                [result for batch in batches for result in model(batch)], dtype=object
            )

    # Mark the UDF as nondeterministic so the optimiser doesn't duplicate the call during filter pushdown.
    return df.withColumn(
        output_col, predict.asNondeterministic()(F.struct(*as_columns(input_cols)))
    )
