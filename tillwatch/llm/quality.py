"""Document quality classification using an additive model over text statistics."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillwatch.llm.additive_model import AdditiveModel, BoostingSettings
from tillwatch.llm.arrays import to_binary_array, from_binary_array
from tillwatch.llm.corpus import select_id_and_text
from tillwatch.llm.tasks import sample_by_hash, stage
from tillwatch.llm.text_features import FEATURES, extract_text_features
from tillwatch.llm.texts import map_text_blocks

MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality from content alone. The model's feature indices follow the order of `FEATURES`."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 50_000,
        boosting: BoostingSettings = BoostingSettings(),
    ) -> Self:
        """Train on the documents in `labels` (doc_id, quality), where 1 is high quality and 0 is low quality.

        At most `max_training_rows` documents are sampled, by a hash of the id. Features are extracted on the
        executors, so the texts are never collected to the driver, where the model is fitted.

        Labels other than 0 or 1 and labels without a matching document are ignored. Duplicate ids are reduced
        to their lowest label and one deterministically chosen text. With no labels, every score is 0.5.
        """
        texts = select_id_and_text(docs)
        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
            .join(texts, "doc_id", "left_semi")
        )
        sampled_labels = sample_by_hash(
            stage(valid_labels, "labels"), "doc_id", max_training_rows
        )
        features = map_text_blocks(
            lambda block: to_binary_array(
                extract_text_features(block).ravel(),
                len(FEATURES) * np.arange(len(block) + 1),
            ),
            "text",
            "binary",
        )
        training_data = (
            texts.join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "quality", features.alias("features"))
            .groupBy("doc_id", "quality")
            .agg(F.max("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        feature_matrix = from_binary_array(training_data["features"], np.float32)[
            0
        ].reshape(-1, len(FEATURES))
        return cls(
            AdditiveModel.fit(
                feature_matrix, training_data["quality"].to_numpy(), boosting
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null text is scored as an empty string."""
        model = self.model
        return map_text_blocks(
            lambda block: model.probability(extract_text_features(block)),
            text,
            "double",
        )

    def keep(self, docs: DataFrame, threshold: float = MIN_QUALITY_SCORE) -> DataFrame:
        """Filter to rows scoring at least `threshold`, preserving all columns. Does not shuffle.

        Each row is scored independently, including rows with null or duplicate ids.
        """
        return docs.filter(self.score() >= threshold)
