"""Table-level data quality gates. All gates for a table are evaluated in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.sources.control import control_table

REQUIRED_COLUMNS = "required_columns"
UNIQUE_GRAIN = "unique_grain"


class GateError(ValueError):
    """Raised when a table fails the quality gate named in ``gate``."""

    def __init__(self, gate: str, reason: str):
        super().__init__(f"Gate {gate} failed: {reason}")
        self.gate = gate


@dataclass(frozen=True)
class Gate:
    """A check that the sum of ``amount`` over all rows equals ``expected``.

    The violation count is the absolute difference. An empty table uses ``when_empty`` as its sum,
    and fails the gate if that is None.
    """

    name: str
    amount: Column
    expected: int
    when_empty: int | None = 0


def no_violations_gate(name: str, is_violation: Column) -> Gate:
    """Build a gate that counts each row matching ``is_violation`` as a violation."""
    return Gate(name, is_violation.cast("int"), expected=0)


def row_count_gate(name: str, expected: int) -> Gate:
    """Build a gate that checks that the row count equals ``expected``."""
    return Gate(name, F.lit(1), expected)


def column_sum_gate(name: str, column: str, expected: int) -> Gate:
    """Build a gate that reconciles a column's sum with the source total. Empty tables fail."""
    return Gate(name, F.col(column), expected, when_empty=None)


@dataclass(frozen=True)
class GateSuiteResult:
    """A table's row count and first gate ``failure``, which is None if all gates passed."""

    row_count: int
    failure: GateError | None

    def enforce(self) -> None:
        """Raise the failure, if there is one."""
        if self.failure:
            raise self.failure


@dataclass(frozen=True)
class GateSuite:
    """A table's quality checks, in order: required ``columns``, ``gates`` and unique ``grain``."""

    columns: Sequence[str]
    gates: Sequence[Gate]
    grain: Sequence[str] = ()

    def missing_columns(self, df: DataFrame) -> list[str]:
        """Return the sorted names of the required columns missing from ``df``."""
        return sorted(set(self.columns) - set(df.columns))

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per gate, in order, with ``gate``, ``violations`` and ``passed``.

        If required columns are missing, the other gates cannot run and are omitted.
        """
        if missing := self.missing_columns(df):
            spark = df.sparkSession
            counts = control_table(spark, [(len(missing),)], f"{REQUIRED_COLUMNS} long")
        else:
            counts = self._violations(df).drop("_rows")
        return counts.unpivot([], counts.columns, "gate", "violations").withColumn(
            "passed", F.col("violations").eqNullSafe(0)
        )

    def evaluate(self, df: DataFrame) -> GateSuiteResult:
        """Return the row count of ``df`` and its first gate failure, if any."""
        if missing := self.missing_columns(df):
            failure = GateError(REQUIRED_COLUMNS, f"missing {', '.join(missing)}")
            return GateSuiteResult(df.count(), failure)
        counts = self._violations(df).first().asDict()
        row_count = counts.pop("_rows") or 0
        for gate, violations in counts.items():
            if violations != 0:
                reason = "no rows" if violations is None else f"{violations} violations"
                return GateSuiteResult(row_count, GateError(gate, reason))
        return GateSuiteResult(row_count, None)

    def enforce(self, df: DataFrame) -> None:
        """Raise :class:`GateError` for the first gate that ``df`` fails."""
        self.evaluate(df).enforce()

    def _violations(self, df: DataFrame) -> DataFrame:
        """Return a single row with the row count (``_rows``) and each gate's violation count."""
        subtotals = df.groupBy(*self.grain).agg(
            F.count("*").alias("_rows"),
            *[F.sum(gate.amount).alias(f"_{gate.name}") for gate in self.gates],
        )
        violations = {"_rows": F.sum("_rows"), REQUIRED_COLUMNS: F.lit(0)}
        for gate in self.gates:
            total = F.coalesce(F.sum(f"_{gate.name}"), F.lit(gate.when_empty))
            violations[gate.name] = F.abs(total - gate.expected)
        if self.grain:
            violations[UNIQUE_GRAIN] = F.count_if(F.col("_rows") > 1)
        return subtotals.agg(
            *[count.cast("long").alias(name) for name, count in violations.items()]
        )
