"""Storage paths for the data lake layers."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from emberlake.scratch import scratch_folder


@dataclass(frozen=True)
class Lake:
    """The location of every table that the jobs write."""

    bronze: str
    quarantine: str
    batch_quarantine: str
    silver: str
    summary: str
    resolution: str
    run_log: str

    @classmethod
    def at(cls, root: str) -> "Lake":
        """Return the default directory layout under ``root``."""
        return cls(
            bronze=f"{root}/bronze",
            quarantine=f"{root}/quarantine/full_load",
            batch_quarantine=f"{root}/quarantine/batches",
            silver=f"{root}/silver",
            summary=f"{root}/gold/summary",
            resolution=f"{root}/gold/resolution",
            run_log=f"{root}/runs",
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake in the shared scratch directory, for trial runs."""
        return cls.at(scratch_folder(spark, "lake"))
