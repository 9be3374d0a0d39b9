"""Model plugin interface. The library ships adapters, but no parser, codec or speech model.

A *model* is a function ``(content, file_type) -> result`` that raises if it cannot handle a file.
A *loader* is a picklable, zero-argument function that returns a model. Loaders run lazily on the
executors, at most once per task. An exception in a loader fails the job.
"""

import pkgutil
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

Model = Callable[..., bytes | str | None]
Loader = Callable[[], Model]

# Spark config keys that specify a loader as "module:function".
LOADER_SETTINGS = {
    "parser": "spark.textmill.parser",
    "audio_extractor": "spark.textmill.audioExtractor",
    "speech": "spark.textmill.speech",
}
WIRE_FORMAT_SETTING = "spark.textmill.speech.wireFormat"
TASKS_SETTING = "spark.textmill.modelTasks"
CALLS_PER_TASK_SETTING = "spark.textmill.callsPerTask"


@dataclass(frozen=True)
class Models:
    """Model loaders and concurrency settings for a job.

    Attributes:
        parser: converts a PDF or image to a JSON-encoded parse tree.
        audio_extractor: converts a video to MP3 bytes.
        speech: transcribes MP3 bytes.
        wire_format: whether the speech model takes base64 and returns ``{"predictions": [...]}``.
        tasks: the number of tasks that call models. By default it scales with the input files.
        calls_per_task: concurrent calls within a task. Increase it for remote, thread-safe models.
    """

    parser: Loader | None = None
    audio_extractor: Loader | None = None
    speech: Loader | None = None
    wire_format: bool = False
    tasks: int | None = None
    calls_per_task: int = 1

    def with_settings(self, spark: SparkSession) -> "Models":
        """Return a copy with overrides from the Spark session config applied."""
        loader_names = {
            role: spark.conf.get(setting, None)
            for role, setting in LOADER_SETTINGS.items()
        }
        wire_format = spark.conf.get(WIRE_FORMAT_SETTING, str(self.wire_format))
        return replace(
            self,
            **{
                role: pkgutil.resolve_name(name)
                for role, name in loader_names.items()
                if name
            },
            wire_format=wire_format.lower() == "true",
            tasks=int(spark.conf.get(TASKS_SETTING, "0")) or self.tasks,
            calls_per_task=int(
                spark.conf.get(CALLS_PER_TASK_SETTING, str(self.calls_per_task))
            ),
        )
