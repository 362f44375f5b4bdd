"""A registry that tracks which saved model is active for serving."""

from pyspark.sql import SparkSession

from riskloom.sources.files import VersionLog


class ModelRegistry:
    """A versioned pointer to the active model folder. Every change is logged, and models are never modified."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._versions = VersionLog(spark, path)

    def in_service(self) -> str:
        """Return the folder of the active model."""
        _, record = self._versions.latest()
        if record is None:
            raise LookupError(f"The registry {self._path} has no model in service yet.")
        return record["model"]

    def put_in_service(self, model_folder: str, reason: str) -> None:
        self._versions.add({"model": model_folder, "reason": reason})
