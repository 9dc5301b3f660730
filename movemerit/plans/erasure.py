"""Apply erasure requests to the store, its previous versions, the tiers and the reports.

The library deletes only folders created by the running application. Any other folder with residual
personal data, such as an access request export, is reported so that the storage owner can
expire it.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.functions.text import pseudonym
from movemerit.operators import geocoding, privacy
from movemerit.operators.keyed import union_by_name
from movemerit.operators.skew import fits_broadcast, with_reliable_size_estimate
from movemerit.plans import personal_data, publishing
from movemerit.plans.publishing import Outputs
from movemerit.policy import Run
from movemerit.session import run_concurrently
from movemerit.sources.bundles import Format, read_published
from movemerit.sources.folders import RETIRED_DIR, Folder
from movemerit.sources.scratch import materialize
from movemerit.sources.store import Store


class TracesRemain(Exception):
    """Raised when folders from previous runs still contain erased employees' data."""


def erase_everywhere(
    store: Store,
    employees: DataFrame,
    run: Run,
    outputs: Outputs,
    file_format: Format = "parquet",
    salt: str = "",
) -> DataFrame:
    """Erase the employees, republish the tiers and the run's report, and scan for residual data.

    Returns each folder that still contains their id, pseudonym or cached address, as ``location``,
    ``dataset``, ``path`` and ``n_traces``. Every step is idempotent, so a retry completes the job.
    """
    ids = with_reliable_size_estimate(employees.select("employee_id").distinct())
    personal_data.erase(store, ids)
    addresses = materialize(
        privacy.find_unshared_addresses(
            ids, _read_all_roster_versions(store), store.read("employees")
        )
    )
    personal_data.purge_cached_addresses(store, addresses)
    publish_actions = {
        "tiers": partial(publishing.publish_tiers, store, run, outputs.tiers, salt),
        "report": partial(
            publishing.publish_report, store, run, outputs.reports, file_format
        ),
    }
    run_concurrently(store.spark, publish_actions)
    for path in store.superseded() + outputs.leftovers(store.spark):
        Folder(store.spark, path).remove_if_own()
    return materialize(_find_residual_data(store, outputs, ids, addresses, salt))


def _read_all_roster_versions(store: Store) -> DataFrame:
    """Read addresses from every retained roster version, so former addresses are erased too."""
    reader = store.spark.read.schema("employee_id string, address string")
    return reader.parquet(*store.versions("employees"))


def _list_data_folders(
    store: Store, outputs: Outputs
) -> dict[tuple[str, str], list[str]]:
    """List all folders with data files, current or not, grouped by location and dataset."""
    paths_by_dataset = defaultdict(list)
    for path in store.versions():
        if Folder(store.spark, path).names("[a-z]*"):
            paths_by_dataset["store", path.split("/")[-2]].append(path)
    output_globs = {
        **{tier: (outputs.tiers, tier) for tier in publishing.ALLOWED_COLUMNS},
        "report": (outputs.reports, "report_*"),
        "export": (outputs.exports, "[^_]*"),
    }
    for location, (root, pattern) in output_globs.items():
        folder = Folder(store.spark, root)
        for name in folder.names(f"{pattern}/[a-z]*") + folder.names(
            f"{RETIRED_DIR}/*/{pattern}/[a-z]*"
        ):
            paths_by_dataset[location, name.rpartition("/")[2]].append(
                folder.child(name)
            )
    return paths_by_dataset


def _find_residual_data(
    store: Store, outputs: Outputs, ids: DataFrame, addresses: DataFrame, salt: str
) -> DataFrame:
    identifiers = {
        "employee_id": (F.col("employee_id"), ids),
        "pseudo_id": (
            F.col("pseudo_id"),
            ids.select(pseudonym(F.col("employee_id"), salt)),
        ),
        "cache_key": (geocoding.extract_cached_address(), addresses),
    }
    scans = []
    for dataset_key, paths in _list_data_folders(store, outputs).items():
        for path in paths:
            df = read_published(store.spark, path)
            for kind in identifiers.keys() & df.columns:
                projected = df.select(
                    *map(F.lit, (*dataset_key, path, kind)), identifiers[kind][0]
                )
                scans.append(
                    projected.toDF("location", "dataset", "path", "kind", "mark")
                )
    targets = union_by_name(
        values.toDF("mark").withColumn("kind", F.lit(kind))
        for kind, (_, values) in identifiers.items()
    )
    candidates = union_by_name(scans)
    targets = with_reliable_size_estimate(targets)
    if fits_broadcast(targets):
        candidates = candidates.join(targets, ["kind", "mark"], "left_semi")
    return (
        candidates.groupBy("location", "dataset", "path", "kind", "mark")
        .count()
        .join(targets, ["kind", "mark"], "left_semi")
        .groupBy("location", "dataset", "path")
        .agg(F.sum("count").alias("n_traces"))
    )
