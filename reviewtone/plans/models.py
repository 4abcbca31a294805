"""What the jobs that score with one saved model have in common."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtone.frames import create_empty_df
from reviewtone.model import SentimentModel
from reviewtone.sources.models import ModelNotFoundError, ModelRegistry

log = logging.getLogger(__name__)

CHOSEN_MODEL = "tuned"

Job = Callable[..., DataFrame]


def saved_model(spark: SparkSession, data_dir: str, name: str) -> SentimentModel:
    """Load a model of the ``saved_models`` table by name. Jobs do so before they write anything."""
    return ModelRegistry.in_folder(spark, data_dir).get(name)


def model_job(columns: str) -> Callable[[Job], Job]:
    """Declare the result ``columns`` of a job that needs a saved model.

    If that model is missing, the job logs a warning and returns those columns with no rows.
    """

    def decorate(job: Job) -> Job:
        @wraps(job)
        def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            schema = StructType.fromDDL(columns)
            try:
                return job(spark, data_dir, *args, **kwargs).select(*schema.names)
            except ModelNotFoundError as missing:
                log.warning("%s scores nothing. %s", job.__name__, missing)
                return create_empty_df(spark, schema)

        return run

    return decorate
