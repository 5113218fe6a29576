"""Versioned model bundles (weights, scaler and feature order) and their storage."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit

from formcast.functions.probability import sigma_from_log_var
from formcast.model.examples import Scaler
from formcast.model.network import Network
from formcast.operators.forecasts import with_scores
from formcast.schemas import BUNDLES
from formcast.sources.files import VersionedDocument

DEFAULT_VERSION = "v1_hetero_nll"
MODEL_FETCH_SIZE = 64

_HIDDEN_LAYERS = (("w1", "b1"), ("w2", "b2"), ("w3", "b3"))


class ModelNotFoundError(LookupError):
    pass


class InvalidBundleError(ValueError):
    """Raised when a model bundle has missing fields, mismatched shapes or invalid values."""


class ModelBundle(NamedTuple):
    """All state needed for inference. Features are selected by name, so column order does not matter."""

    version: str
    scaler: Scaler
    network: Network

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> ModelBundle:
        """Build a bundle from a ``model_bundles`` row, raising ``InvalidBundleError`` if validation fails."""
        if missing := [name for name in BUNDLES.columns if record.get(name) is None]:
            raise InvalidBundleError(
                f"model {record.get('model_version')!r} lacks {', '.join(missing)}"
            )
        version = record["model_version"]
        feature_names = tuple(record["feature_names"])
        try:
            layers = [
                (np.array(record[w], float), np.array(record[b], float))
                for w, b in _HIDDEN_LAYERS
            ]
            head_weights = np.array([record["w_mu"], record["w_log_var"]], float).T
            layers.append(
                (head_weights, np.array([record["b_mu"], record["b_log_var"]], float))
            )
            mean, scale = np.array(
                [record["scaler_mean"], record["scaler_scale"]], float
            )
        except ValueError as error:
            raise InvalidBundleError(
                f"model {version!r} has arrays of uneven length"
            ) from error

        network = Network.of(layers)
        widths = (len(feature_names), *network.widths[1:])
        if len(mean) != len(feature_names) or [
            weights.shape for weights, _ in layers
        ] != list(zip(widths, widths[1:])):
            raise InvalidBundleError(
                f"the scaler and layers of model {version!r} do not fit together"
            )
        if not (
            np.isfinite(np.concatenate([network.parameters, mean, scale])).all()
            and (scale > 0).all()
        ):
            raise InvalidBundleError(
                f"model {version!r} has a number that is not finite or a scale that is not positive"
            )
        return cls(version, Scaler(feature_names, mean, scale), network)

    def to_record(self) -> dict[str, Any]:
        """Serialise the bundle as a ``model_bundles`` row."""
        *hidden_layers, (head_weights, head_bias) = self.network.layers()
        arrays = {"scaler_mean": self.scaler.mean, "scaler_scale": self.scaler.scale}
        for field_names, layer in zip(_HIDDEN_LAYERS, hidden_layers, strict=True):
            arrays.update(zip(field_names, layer))
        arrays.update(
            w_mu=head_weights[:, 0],
            b_mu=head_bias[0],
            w_log_var=head_weights[:, 1],
            b_log_var=head_bias[1],
        )
        fields = {name: array.tolist() for name, array in arrays.items()}
        return {
            "model_version": self.version,
            "feature_names": list(self.scaler.names),
            **fields,
        }

    def distribution(self, masked_feature: str | None = None) -> Column:
        """Return a struct column of ``mu`` and ``log_var``, both null if any feature is null or non-finite.

        Only the feature columns are sent to Python workers, in Arrow batches. If given, ``masked_feature`` is
        replaced with its mean.
        """
        scaler, network = self.scaler, self.network

        @arrow_udf("mu double, log_var double")
        def predict(*columns: pa.Array) -> pa.Array:
            arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
            features = scaler.standardise(dict(zip(scaler.names, arrays)))
            is_invalid = ~np.isfinite(features).all(axis=1)
            features[is_invalid] = 0
            if masked_feature:
                features[:, scaler.names.index(masked_feature)] = 0
            outputs = [
                pa.array(output, mask=is_invalid)
                for output in network.predict(features)
            ]
            return pa.StructArray.from_arrays(outputs, ["mu", "log_var"])

        return predict(
            *[expr(f"try_cast(`{name}` AS DOUBLE)") for name in scaler.names]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the raw prediction columns ``mu``, ``log_var`` and ``sigma``."""
        predictions = df.withColumn("distribution", self.distribution())
        sigma = sigma_from_log_var("distribution.log_var")
        return predictions.select("*", "distribution.*", sigma.alias("sigma")).drop(
            "distribution"
        )

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add ``mu_pts``, ``sigma_pts``, the derived probabilities and scores, and ``model_version``."""
        predictions = (
            self.predict(df)
            .withColumnsRenamed({"mu": "mu_pts", "sigma": "sigma_pts"})
            .drop("log_var")
        )
        return with_scores(predictions).withColumn("model_version", lit(self.version))


def read_bundles(bundles_df: DataFrame) -> Iterator[ModelBundle]:
    """Yield all models in a ``model_bundles`` table in version order, fetching in batches as each is about 110 KB."""
    remaining = bundles_df
    while True:
        records = (
            remaining.orderBy("model_version")
            .limit(MODEL_FETCH_SIZE)
            .toArrow()
            .to_pylist()
        )
        yield from map(ModelBundle.from_record, records)
        if len(records) < MODEL_FETCH_SIZE:
            return
        remaining = bundles_df.filter(
            col("model_version") > records[-1]["model_version"]
        )


class ModelStore:
    """File-based model store with one subdirectory per model version.

    Each model is a single JSON document, so its weights can never be loaded with another model's scaler, and loading
    executes no code. Saving an existing version adds a revision and preserves the earlier ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, version: str) -> str:
        if not version.strip("."):
            raise ValueError(f"{version!r} cannot name a model version")
        return f"{self.root}/{quote(version, safe='')}"

    def save(self, bundle: ModelBundle) -> None:
        self._revisions(bundle.version).replace(
            json.dumps(bundle.to_record(), allow_nan=False).encode()
        )

    def load(self, version: str) -> ModelBundle:
        if (payload := self._revisions(version).current()) is None:
            raise ModelNotFoundError(f"there is no model {version!r} in {self.root}")
        return ModelBundle.from_record(json.loads(payload))

    def _revisions(self, version: str) -> VersionedDocument:
        return VersionedDocument(self.spark, f"{self.folder(version)}/bundle")
