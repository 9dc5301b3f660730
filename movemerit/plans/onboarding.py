"""Onboard new sites by loading their spreadsheets into the stored roster."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.functions.benefits import is_bonus_rejected, earns_bonus
from movemerit.functions.numbers import total_euros
from movemerit.operators import cleaning, geocoding
from movemerit.operators.commutes import check_commutes
from movemerit.operators.geocoding import Resolver
from movemerit.operators.rewards import compute_bonus
from movemerit.plans.commutes import refresh_cache
from movemerit.plans.loading import load_workbooks
from movemerit.policy import Run
from movemerit.session import run_concurrently
from movemerit.sources import workbooks
from movemerit.sources.schemas import SCHEMAS
from movemerit.sources.scratch import materialize
from movemerit.sources.store import Store

log = logging.getLogger(__name__)


def onboard(
    store: Store, files: DataFrame, run: Run, resolver: Resolver | None = None
) -> DataFrame:
    """Insert new employees from the workbooks and return them with commute status and bonus.

    Invalid files are listed in ``workbook_checks``, and invalid rows in ``onboarding_hr_quarantine``
    and ``onboarding_sport_quarantine``. Existing employees are unchanged. The roster is written
    last, so an interrupted job can be retried, and rerunning a completed one adds no employees.
    """
    load_workbooks(store, files)
    hr_rows, sport_rows = workbooks.split_deliveries(store.read("workbook_rows"))
    roster, declarations = (
        store.read(table, SCHEMAS[table]) for table in ("employees", "employee_sports")
    )
    hr_validation = cleaning.validate_employees(hr_rows, run.at, keep_position=True)
    sport_validation = cleaning.validate_sports(
        sport_rows, hr_validation.accepted, run.at
    )
    new_employees = materialize(
        hr_validation.accepted.join(roster, "employee_id", "left_anti")
    )

    refresh_cache(store, new_employees, run.policy.geocoder, resolver)
    coordinates = geocoding.get_cached_coordinates(
        store.read("geocode_cache"), run.policy.geocoder
    )
    bonus_columns = {
        "eligible_prime": earns_bonus(F.col("geo_status")),
        "prime_amount": compute_bonus(run.policy),
    }
    checked = check_commutes(new_employees, coordinates, run.policy).withColumns(
        bonus_columns
    )
    onboarded = materialize(
        cleaning.with_declared_sport(checked, sport_validation.accepted)
    )

    # The site's declarations replace any that were stored before the employee was onboarded.
    new_declarations = sport_validation.accepted.join(
        onboarded, "employee_id", "left_semi"
    )
    declarations = declarations.join(onboarded, "employee_id", "left_anti").unionByName(
        new_declarations
    )
    writes = {
        "hr": lambda: store.replace("onboarding_hr_quarantine", hr_validation.rejected),
        "sport": lambda: store.replace(
            "onboarding_sport_quarantine", sport_validation.rejected
        ),
        "declared": lambda: store.replace("employee_sports", declarations),
    }
    run_concurrently(store.spark, writes)
    store.append("employees", onboarded.select(*roster.columns))

    alert_count = F.count_if(is_bonus_rejected(F.col("geo_status")))
    totals = onboarded.agg(
        F.count("*"), alert_count, total_euros("prime_amount")
    ).first()
    log.info("onboarded %d newcomers, with %d alerts and bonuses of %s EUR", *totals)
    return onboarded
