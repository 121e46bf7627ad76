"""Resumable loop state for iterative jobs.

Each finished round of an iterative job (spanning forest, connected
components, k-means) is written as Parquet under the shared work area, keyed
by the job and its parameters. Writing and re-reading a round cuts the plan's
lineage, so a loop of many rounds keeps a plan of constant size, and a job
that is stopped and started again picks up from the last finished round. A job
that has come to its end says so, and the next one starts afresh.

Layout: ``<work>/state/<job>/<key>/pass=<p>/round=<r>/a=<attempt>/{<frame>...,meta}``.
A round counts as finished once its ``meta`` folder holds ``_SUCCESS``; a
crashed attempt is simply ignored. Rounds written earlier in the same run are
released once a newer round is finished.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tessera.session import (
    hadoop_delete,
    hadoop_list_dirs,
    hadoop_path_exists,
    hadoop_write,
    job_key,
    run_id,
    work_path,
)


@dataclass
class Round:
    number: int
    frames: dict[str, DataFrame]
    meta: dict


@dataclass
class LoopState:
    spark: SparkSession
    job: str
    params: tuple
    keep_history: bool = False
    _attempt: str = field(default_factory=run_id)
    _written: list[str] = field(default_factory=list)

    @property
    def _root(self) -> str:
        from tessera import __version__

        return work_path(self.spark, "state", self.job, job_key(self.job, __version__, *self.params))

    @cached_property
    def base(self) -> str:
        return f"{self._root}/pass={len(hadoop_list_dirs(self.spark, f'{self._root}/finished'))}"

    def latest(self) -> Round | None:
        """The last finished round, or None when the job has not run before."""
        best: tuple[int, str] | None = None
        for rdir in hadoop_list_dirs(self.spark, self.base):
            if not rdir.startswith("round="):
                continue
            number = int(rdir.split("=", 1)[1])
            for adir in hadoop_list_dirs(self.spark, f"{self.base}/{rdir}"):
                path = f"{self.base}/{rdir}/{adir}"
                if hadoop_path_exists(self.spark, f"{path}/meta/_SUCCESS"):
                    if best is None or number > best[0]:
                        best = (number, path)
        if best is None:
            return None
        number, path = best
        meta_row = self.spark.read.json(f"{path}/meta").first()
        meta = json.loads(meta_row["meta"])
        frames = {
            name: self.spark.read.parquet(f"{path}/{name}")
            for name in meta.get("_frames", [])
        }
        return Round(number, frames, meta)

    def save(self, number: int, frames: dict[str, DataFrame], meta: dict) -> Round:
        """Write a finished round and return it re-read (lineage cut)."""
        path = f"{self.base}/round={number:06d}/a={self._attempt}"
        for name, df in frames.items():
            df.write.mode("errorifexists").parquet(f"{path}/{name}")
        meta = dict(meta)
        meta["_frames"] = list(frames)
        hadoop_write(self.spark, f"{path}/meta/meta.json", json.dumps({"meta": json.dumps(meta)}))
        hadoop_write(self.spark, f"{path}/meta/_SUCCESS", "")
        if not self.keep_history:
            for old in self._written:
                hadoop_delete(self.spark, old)
            self._written = []
        self._written.append(path)
        reread = {name: self.spark.read.parquet(f"{path}/{name}") for name in frames}
        return Round(number, reread, meta)

    def finish(self) -> None:
        """End the job: the next one starts afresh. No frame of a saved round may still be in use."""
        path = self.base
        hadoop_write(self.spark, f"{self._root}/finished/{self._attempt}/{path.rsplit('=', 1)[1]}", "")
        for old in self._written:
            hadoop_delete(self.spark, old)
        self._written = []
