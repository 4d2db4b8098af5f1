"""Writers that save stages and pipelines in the native ``pyspark.ml`` format, readable by ``PipelineModel.load``.

For each line of metadata, the built-in writers sequentially run one Python task per cluster core.
These writers emit the same line from the JVM and save a pipeline's stages concurrently.
"""

from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql.functions import lit

from holdfast.session import run_concurrently


class StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self._write_metadata(path)

    def _write_metadata(self, path: str, params: dict[str, Any] | None = None) -> None:
        metadata = self._get_metadata_to_save(
            self.instance, self.sparkSession, paramMap=params
        )
        self.sparkSession.range(0, 1, 1, 1).select(lit(metadata)).write.text(
            f"{path}/metadata"
        )


class _PipelineWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        stages = self.instance.stages
        stage_path = partial(
            PipelineSharedReadWrite.getStagePath,
            numStages=len(stages),
            stagesDir=f"{path}/stages",
        )
        save_tasks = [
            partial(stage.save, stage_path(stage.uid, index))
            for index, stage in enumerate(stages)
        ]
        run_concurrently(self.sparkSession, save_tasks)
        self._write_metadata(
            path, {"stageUids": [stage.uid for stage in stages], "language": "Python"}
        )


def save_pipeline(pipeline: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to a new directory. Its metadata is written last, so a partial save cannot be loaded."""
    _PipelineWriter(pipeline).save(path)
