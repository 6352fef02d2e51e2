"""Data quality: row-level validation rules and table-level quality gates."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.quoting import identifier

Rules = Mapping[str, str]

# Named SQL predicates that an order must satisfy to be included in cleaned silver.
ORDER_RULES: Rules = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_quantity": "quantity > 0",
    "valid_price": "unit_price > 0",
}
ALL_RULES = "all_rules"

_ROWS = "_rows"


def passes_rules(rules: Rules) -> Column:
    """Return a predicate that is true if a row passes every rule, and false or null otherwise."""
    return reduce(and_, map(F.expr, rules.values()), F.lit(True))


def fails(condition: Column) -> Column:
    """Return a predicate for the rows a filter would drop: where `condition` is false or null."""
    return ~condition.eqNullSafe(True)


def filter_valid(df: DataFrame, rules: Rules = ORDER_RULES) -> DataFrame:
    """Return the rows that pass every rule. A rule that evaluates to null counts as failed."""
    return df.filter(passes_rules(rules))


def filter_invalid(df: DataFrame, rules: Rules = ORDER_RULES) -> DataFrame:
    """Return the rows that `filter_valid` drops, with the rules they fail in `failed_rules`."""
    return df.filter(fails(passes_rules(rules))).withColumn(
        "failed_rules", failed_rules(rules)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows where all the given columns are non-null."""
    return df.filter(reduce(and_, (F.col(column).isNotNull() for column in columns)))


def failed_rules(rules: Rules = ORDER_RULES) -> Column:
    """Return the comma-separated names of the rules a row fails, in rule order."""
    return F.concat_ws(
        ",", *(F.when(fails(F.expr(rule)), name) for name, rule in rules.items())
    )


def count_by_rule(
    df: DataFrame, keys: Sequence[str], rules: Rules = ORDER_RULES
) -> DataFrame:
    """Count `passed_rows` and `failed_rows` per group, for each rule and for `all_rules`."""
    conditions = {name: F.expr(rule) for name, rule in rules.items()}
    conditions[ALL_RULES] = passes_rules(rules)
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias(_ROWS),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .unpivot([*keys, _ROWS], None, "rule_name", "passed_rows")
        .withColumn("failed_rows", F.col(_ROWS) - F.col("passed_rows"))
        .drop(_ROWS)
    )


@dataclass(frozen=True)
class Gate:
    """A named table-level check. `violations` is a SQL aggregate that is 0 if the table passes."""

    name: str
    violations: str

    @classmethod
    def no_rows(cls, name: str, predicate: str) -> "Gate":
        """Create a gate that counts rows matching the SQL predicate as violations."""
        return cls(name, f"count_if({predicate})")

    @classmethod
    def no_nulls(cls, column: str) -> "Gate":
        """Create the gate `null_<column>`, which counts nulls in the column as violations."""
        return cls.no_rows(f"null_{column}", f"{identifier(column)} IS NULL")


NOT_EMPTY = Gate("not_empty", "if(count(*) = 0, 1L, 0L)")
NULL_ORDER_ID = Gate.no_nulls("order_id")
NEGATIVE_AMOUNT = Gate.no_rows("negative_amount", "total_amount < 0")


def rule_gates(rules: Rules) -> list[Gate]:
    """Create gates that count failing rows: one per rule, plus a combined `all_rules` gate."""
    combined_rule = " AND ".join(f"({rule})" for rule in rules.values()) or "true"
    gate_rules = {**rules, ALL_RULES: combined_rule}
    return [
        Gate.no_rows(name, f"({rule}) IS NOT TRUE") for name, rule in gate_rules.items()
    ]


@dataclass(frozen=True)
class Inspection:
    """Quality gate results for a table: its row count and violation counts by gate name."""

    row_count: int
    violations: Mapping[str, int]

    @staticmethod
    def aggregates(gates: Sequence[Gate]) -> list[Column]:
        """Return the `agg` or `observe` expressions that evaluate all gates in a single pass."""
        counts = (F.expr(gate.violations).alias(gate.name) for gate in gates)
        return [F.count("*").alias(_ROWS), *counts]

    @classmethod
    def of(cls, metrics: Mapping[str, int]) -> "Inspection":
        """Build an `Inspection` from the computed values of `aggregates`."""
        return cls(
            metrics[_ROWS], {name: n for name, n in metrics.items() if name != _ROWS}
        )

    def __add__(self, other: "Inspection") -> "Inspection":
        """Combine the results of two loads. Only valid for gates that count rows."""
        violations = Counter(self.violations)
        violations.update(other.violations)
        return Inspection(self.row_count + other.row_count, dict(violations))

    @property
    def failures(self) -> dict[str, int]:
        """Violation counts for the gates that failed."""
        return {name: count for name, count in self.violations.items() if count}


def evaluate_gates(df: DataFrame, gates: Sequence[Gate]) -> Inspection:
    """Eagerly count the rows and each gate's violations in a single pass."""
    return Inspection.of(df.agg(*Inspection.aggregates(gates)).first().asDict())


def gate_report(df: DataFrame, gates: Sequence[Gate]) -> DataFrame:
    """Return one row per gate with `check_name`, `rows_checked`, `violations` and `passed`."""
    return (
        df.agg(*Inspection.aggregates(gates))
        .unpivot(_ROWS, None, "check_name", "violations")
        .select(
            "check_name",
            F.col(_ROWS).alias("rows_checked"),
            "violations",
            (F.col("violations") == 0).alias("passed"),
        )
    )
