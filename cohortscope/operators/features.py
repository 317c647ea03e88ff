"""Model features: category indices, assembled vectors, uncentred scaling.

Preparation is one ``pyspark.ml`` pipeline, fitted once and returned so that
the same indices and scale factors can be applied to new rows:

1. one multi-column ``StringIndexer`` (frequency rank, 0.0 for the most
   frequent value, ties in ascending text order) -- a single pass over the
   data for all categorical columns;
2. ``VectorAssembler``: the numeric features in the order given, then the
   indices in categorical order;
3. ``StandardScaler(withMean=False, withStd=True)``: each slot divided by its
   sample standard deviation, no centring (a constant slot gives 0.0).

The fit can use all rows (indices and scales see held-out rows) or only the
training side of a split, with unseen categories mapped to one extra index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSEMBLED = "features_assembled"
PREPARED = "prepared_features"


def index_name(column: str) -> str:
    """Name of the index column of a categorical feature: ``idx_<column>``."""
    return f"idx_{column}"


def category_indexer(columns: Sequence[str], keep_unseen: bool = False) -> StringIndexer:
    """One indexer for all ``columns``: frequency rank as a double, ties by ascending text."""
    return StringIndexer(inputCols=list(columns), outputCols=[index_name(c) for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid="keep" if keep_unseen else "error")


def index_categories(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, PipelineModel]:
    """Add ``idx_<col>`` for each column; returns the indexed rows and the fitted indexer."""
    model = Pipeline(stages=[category_indexer(columns)]).fit(df)
    return model.transform(df), model


def assembler(features: Sequence[str], categorical: Sequence[str] = ()) -> VectorAssembler:
    """Numeric features in ``features`` order, then the indices in ``categorical`` order."""
    numeric = [f for f in features if f not in categorical]
    return VectorAssembler(inputCols=numeric + [index_name(c) for c in categorical], outputCol=ASSEMBLED,
                           handleInvalid="error")


def assemble_features(df: DataFrame, features: Sequence[str], categorical: Sequence[str] = ()) -> DataFrame:
    """Add ``features_assembled`` (indices must already exist for ``categorical``)."""
    return assembler(features, categorical).transform(df)


def scaler() -> StandardScaler:
    """Uncentred scaler: each slot of ``features_assembled`` over its sample standard deviation."""
    return StandardScaler(inputCol=ASSEMBLED, outputCol=PREPARED, withMean=False, withStd=True)


def scale_features(df: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Add ``prepared_features``: each slot of ``features_assembled`` over its sample standard deviation."""
    model = Pipeline(stages=[scaler()]).fit(df)
    return model.transform(df), model


def _check_columns(target: str, features: Sequence[str], categorical: Sequence[str]) -> None:
    missing = [c for c in categorical if c not in features]
    if missing:
        raise ValueError(f"categorical features must also be listed as features: {missing}")
    if target in features:
        raise ValueError(f"the target {target!r} cannot also be a feature")


def _required(column: str) -> Column:
    """The column itself; a NULL in it stops the job."""
    return F.when(F.col(column).isNull(), F.raise_error(F.lit(f"NULL category in {column}"))).otherwise(
        F.col(column)).alias(column)


def preparation_pipeline(features: Sequence[str], categorical: Sequence[str] = (),
                         keep_unseen: bool = False) -> Pipeline:
    """Indexer (when there are categorical features), assembler and scaler as one pipeline."""
    stages = [category_indexer(categorical, keep_unseen)] if categorical else []
    return Pipeline(stages=stages + [assembler(features, categorical), scaler()])


def prepare_features(df: DataFrame, target: str, features: Sequence[str], categorical: Sequence[str] = (),
                     key: str | None = None, fit_rows: DataFrame | None = None
                     ) -> tuple[DataFrame, PipelineModel]:
    """Select key, features and target, then index, assemble and scale.

    The pipeline is fitted on ``fit_rows`` when given (for example the
    training side of a split; unseen categories then get index k, the number
    of categories seen) and otherwise on ``df`` itself.  A NULL category is an
    error either way.  Returns the prepared rows -- key, features, target,
    indices, ``features_assembled`` and ``prepared_features`` -- and the fitted
    ``PipelineModel``.
    """
    features, categorical = list(features), list(categorical)
    _check_columns(target, features, categorical)
    keep = ([key] if key else []) + features + [target]
    checked = [_required(c) if c in categorical else F.col(c) for c in keep]
    selected = df.select(*checked)
    pipeline = preparation_pipeline(features, categorical, keep_unseen=fit_rows is not None)
    fitted = pipeline.fit(selected if fit_rows is None else fit_rows.select(*checked))
    return fitted.transform(selected), fitted


def prepared_passthrough(df: DataFrame, target: str, vector_col: str = PREPARED, key: str | None = None) -> DataFrame:
    """Use a caller's feature vector as is: check it is a vector and return key, vector and target."""
    field = df.schema[vector_col]
    if not isinstance(field.dataType, VectorUDT):
        raise TypeError(f"column {vector_col!r} must be a vector, not {field.dataType.simpleString()}")
    return df.select(*([key] if key else []), F.col(vector_col).alias(PREPARED), target)


def vectors_as_arrays(df: DataFrame, columns: Sequence[str] = (ASSEMBLED, PREPARED)) -> DataFrame:
    """Replace vector columns by ``array<double>`` for storage or comparison."""
    for c in columns:
        if c in df.columns:
            df = df.withColumn(c, vector_to_array(F.col(c)))
    return df


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | str | None = None) -> DataFrame:
    """The first ``n`` rows (by ``order_by`` for a stable result); ``n <= 0`` gives no rows."""
    if n <= 0:
        return df.limit(0)
    if order_by:
        df = df.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
    return df.limit(n)
