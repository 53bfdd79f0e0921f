"""Data quality checks run before a batch is published. Each returns one row, where 0 is a pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import any_of
from tillhouse.functions.money import sum_or_zero
from tillhouse.model.dimensions import DIMENSIONS, HISTORY_DIMENSIONS
from tillhouse.model.feeds import SALES
from tillhouse.operators.constraints import unmatched_keys
from tillhouse.operators.frames import sum_by_key, union_labelled
from tillhouse.operators.scd import IS_CURRENT
from tillhouse.operators.skew import JoinKeyDistribution, lookup_join
from tillhouse.plans.facts import Members

_FOREIGN_KEYS = ("date_key", *(dimension.key for dimension in DIMENSIONS))


def count_key_violations(facts: DataFrame) -> DataFrame:
    """Count `duplicate_facts` (rows beyond the first per sales ID) and facts with `null_keys`."""
    has_null_key = any_of(F.col(key).isNull() for key in (SALES.key, *_FOREIGN_KEYS))
    counts_by_id = facts.groupBy(SALES.key).agg(
        (F.count("*") - 1).alias("duplicate_facts"),
        F.count_if(has_null_key).alias("null_keys"),
    )
    return sum_by_key([counts_by_id.drop(SALES.key)])


def dangling_keys(facts: DataFrame, members: Members, calendar: DataFrame) -> DataFrame:
    """Count distinct `dangling_keys` without a join. A count of 0 rules out orphaned facts."""
    return unmatched_keys(facts, _get_parent_tables(members, calendar)).toDF(
        "dangling_keys"
    )


def dangling_facts(
    facts: DataFrame, members: Members, calendar: DataFrame
) -> DataFrame:
    """Count `dangling_facts`: rows with a foreign key that is missing from its dimension."""
    parents = _get_parent_tables(members, calendar)
    joined = facts.select(*parents)
    key_distribution = JoinKeyDistribution(facts, list(parents))
    for key, parent in parents.items():
        parent_keys = parent.select(key, F.lit(True).alias(f"has_{key}"))
        joined = lookup_join(joined, parent_keys, [key], skew_like=key_distribution)
    is_orphan = any_of(F.col(f"has_{key}").isNull() for key in parents)
    return joined.agg(F.count_if(is_orphan).alias("dangling_facts"))


def bad_current_keys(members: Members) -> DataFrame:
    """Count `bad_current_keys`: customers and products without exactly one current version."""
    versions = {
        dim.name: members[dim].select(
            F.col(dim.natural_key).alias("entity"), IS_CURRENT
        )
        for dim in HISTORY_DIMENSIONS
    }
    return (
        union_labelled("dimension", versions)
        .groupBy("dimension", "entity")
        .agg(F.count_if(IS_CURRENT).alias("current"))
        .agg(F.count_if(F.col("current") != 1).alias("bad_current_keys"))
    )


def net_difference(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the `net_difference` between facts and the staged sales they were built from."""
    amounts = facts.select("net_amount").union(sales.select(-F.col("net_amount")))
    return amounts.agg(sum_or_zero("net_amount").alias("net_difference"))


def _get_parent_tables(members: Members, calendar: DataFrame) -> dict[str, DataFrame]:
    return {"date_key": calendar} | {dim.key: df for dim, df in members.items()}
