"""Model persistence: bundles a classifier with everything needed to score raw payments in a later run."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cardsift.models.training import FittedModel
from cardsift.operators.joins import Summary
from cardsift.operators.matrix import to_matrix
from cardsift.sources.storage import (
    claim_output_path,
    read_json,
    write_json,
    write_table,
)


@dataclass(frozen=True)
class FraudModel:
    """A classifier with its feature list, category codes, alert threshold and last training year.

    Saved as a directory containing the Spark ML pipeline, the category codes table and ``model.json``. The JSON file
    is cleared first and written last, so an interrupted save is treated as a missing model.
    """

    name: str
    classifier: FittedModel
    codes: Summary
    features: tuple[str, ...]
    threshold: float
    cut_year: int

    def score(self, table: DataFrame) -> DataFrame:
        """Return ``txn_id``, ``txn_year``, ``label`` and ``score`` for each row of a feature table or model table."""
        return self.classifier.score(to_matrix(table, self.codes, self.features))

    def save(self, model_dir: str) -> None:
        spark = self.codes.table.sparkSession
        claim_output_path(spark, f"{model_dir}/pipeline")
        write_json(spark, f"{model_dir}/model.json", {})
        self.classifier.pipeline.write().overwrite().save(f"{model_dir}/pipeline")
        write_table(self.codes.table, f"{model_dir}/category_codes")
        metadata = {
            "name": self.name,
            "features": self.features,
            "threshold": self.threshold,
            "cut_year": self.cut_year,
        }
        write_json(spark, f"{model_dir}/model.json", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return bool(read_json(spark, f"{model_dir}/model.json"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FraudModel":
        metadata = read_json(spark, f"{model_dir}/model.json")
        if not metadata:
            raise FileNotFoundError(f"No complete model is saved in {model_dir}.")
        return cls(
            name=metadata["name"],
            classifier=FittedModel(PipelineModel.load(f"{model_dir}/pipeline")),
            codes=Summary.of(spark.read.parquet(f"{model_dir}/category_codes")),
            features=tuple(metadata["features"]),
            threshold=metadata["threshold"],
            cut_year=metadata["cut_year"],
        )
