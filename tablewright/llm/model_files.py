"""Save and load fitted corpus models so that later jobs can reuse them without retraining.

Models are stored as gzipped JSON on any filesystem Spark can access. Unlike pickle, this format
cannot contain executable code.
"""

import gzip
import json
from dataclasses import is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tablewright.llm.language_id import LanguageIdentifier, Tournament
from tablewright.llm.pii import PiiTagger
from tablewright.llm.quality import QualityModel
from tablewright.llm.skip_chain import SkipChainCrf
from tablewright.llm.url_filter import UrlModel
from tablewright.sources.filesystem import Location

Model = LanguageIdentifier | PiiTagger | QualityModel | UrlModel

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (*Model.__args__, SkipChainCrf, Tournament)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write the model to a new file. An existing file is never overwritten."""
    Location(spark, path).write(gzip.compress(json.dumps(_to_plain(model)).encode()))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``."""
    return _from_plain(json.loads(gzip.decompress(Location(spark, path).read())))


def _to_plain(value: Any) -> Any:
    if is_dataclass(value):
        return {"class": type(value).__name__, "fields": _to_plain(vars(value))}
    if isinstance(value, np.ndarray):
        return {"dtype": value.dtype.name, "values": value.tolist()}
    if isinstance(value, dict):
        return {"items": _to_plain(tuple(value.items()))}
    return list(map(_to_plain, value)) if isinstance(value, tuple) else value


def _from_plain(value: Any) -> Any:
    match value:
        case {"class": name, "fields": fields}:
            return _MODEL_CLASSES[name](**_from_plain(fields))
        case {"dtype": dtype, "values": values}:
            return np.array(values, dtype)
        case {"items": items}:
            return dict(_from_plain(items))
        case list():
            return tuple(map(_from_plain, value))
    return value
