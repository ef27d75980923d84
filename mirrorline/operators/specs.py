"""Validation of dataset specs, each a directory pattern and a shell glob that selects symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mirrorline.functions.patterns import PLACEHOLDER, manifest_name, root_prefix

_DEFECT_EXPR = f"""
    CASE WHEN coalesce(pattern, '') = '' THEN 'no_pattern'
         WHEN coalesce(symbol_glob, '') = '' THEN 'no_glob'
         WHEN NOT contains(pattern, '{PLACEHOLDER}') THEN 'no_placeholder'
         WHEN NOT endswith(pattern, '/') THEN 'no_slash' END
"""


def get_invalid_specs(specs: DataFrame) -> DataFrame:
    """Return the specs that fail validation, with the reason in ``defect``."""
    return specs.selectExpr("*", f"{_DEFECT_EXPR} AS defect").filter(
        "defect IS NOT NULL"
    )


def _get_valid_specs(specs: DataFrame) -> DataFrame:
    return specs.filter(f"{_DEFECT_EXPR} IS NULL").withColumns(
        {
            "manifest": manifest_name("pattern", "symbol_glob"),
            "root": root_prefix("pattern"),
        }
    )


def get_active_specs(specs: DataFrame) -> DataFrame:
    """Return ``manifest, spec_id, pattern, symbol_glob, root`` for the specs to run.

    Valid specs are deduplicated by manifest, keeping the highest ``spec_id``.
    """
    latest_spec = expr("max(struct(spec_id, pattern, symbol_glob, root)) AS last")
    return (
        _get_valid_specs(specs)
        .groupBy("manifest")
        .agg(latest_spec)
        .select("manifest", "last.*")
    )


def validate_specs(specs: DataFrame) -> DataFrame:
    """Return each spec's ``status``, plus the ``manifest`` name and ``root`` prefix for valid specs.

    A valid spec is ``active`` or ``superseded``. An invalid one is ``no_pattern``, ``no_glob``,
    ``no_placeholder`` or ``no_slash``.
    """
    active_specs = get_active_specs(specs).selectExpr("spec_id", "'active' AS status")
    valid_specs = (
        _get_valid_specs(specs)
        .join(active_specs, "spec_id", "left")
        .fillna({"status": "superseded"})
    )
    return valid_specs.select("spec_id", "status", "manifest", "root").unionByName(
        get_invalid_specs(specs).selectExpr("spec_id", "defect AS status"),
        allowMissingColumns=True,
    )
