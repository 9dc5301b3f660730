"""The command line.

It exits with 0 on success, 3 if the quality gate blocks, 4 if outputs are out of date or still hold
erased people, and 1 on a crash.
"""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import datetime
from functools import cached_property, partial
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from movemerit.operators import privacy
from movemerit.operators.geocoding import Resolver, make_service_resolver
from movemerit.operators.run_log import STATUS_FINISHED, Outcome
from movemerit.plans import (
    database,
    loading,
    personal_data,
    publishing,
    reconciling,
    rewards,
    runs,
)
from movemerit.plans.erasure import TracesRemain, erase_everywhere
from movemerit.plans.nightly import LOOKUP_TABLES, STAGES, NightlyJob
from movemerit.plans.onboarding import onboard
from movemerit.plans.publishing import Outputs
from movemerit.plans.quality import RunBlocked, require_table_quality
from movemerit.policy import Policy, Run
from movemerit.queries.catalog import QUERIES
from movemerit.session import build_session
from movemerit.sources.database import TABLE_KEYS, Database
from movemerit.sources.store import Store
from movemerit.sources.tables import Tables
from movemerit.sources.workbooks import read_workbook_files
from movemerit.streaming import employees, monitoring
from movemerit.streaming.loading import (
    ingest_activities,
    quarantine_hr_rows,
    upsert_hr_rows,
)

log = logging.getLogger(__name__)

EXIT_BLOCKED = 3
EXIT_UNSETTLED = 4

# Each streaming job with the table that it follows.
_STREAMS = {
    "ingest": ("activities", ingest_activities),
    "congratulations": ("activities", employees.congratulate),
    "progress": ("activities", employees.track_progress),
    "sessions": ("activities", employees.group_sessions),
    "daily-totals": ("activities", monitoring.total_by_day),
    "quality": ("activities", monitoring.watch_quality),
    "hr": ("hr_rows", upsert_hr_rows),
    "hr-quarantine": ("hr_rows", quarantine_hr_rows),
}


@dataclass
class Commands:
    """One public method per command; the first line of its docstring is the command's help."""

    spark: SparkSession
    options: argparse.Namespace

    def run(self) -> None:
        """Run the nightly job, or resume a run that was stopped."""
        self._job().execute(self.options.stop_after)

    def stage(self) -> None:
        """Run one stage of the nightly job."""
        self._job().execute_stage(self.options.name)

    def reprocess(self) -> None:
        """Compute rewards from the stored tables as a new run, or in place of a stored one."""
        require_table_quality(self._store, self._run)
        rewards.compute_rewards(self._store, self._run)

    def reconcile(self) -> None:
        """Check that a run's log row, audit record, report and tiers show its stored rewards."""
        if self.options.repair:
            require_table_quality(self._store, self._run)
            reconciling.republish(self._store, self._run, *self._publishing)
        reconciling.require_consistent_outputs(
            self._store, self._run.run_id, self._outputs
        )

    def onboard(self) -> None:
        """Add the people in newly joined sites' workbooks to the roster."""
        folder = self.options.workbooks
        files = (
            read_workbook_files(self.spark, folder)
            if folder
            else self._inputs["workbooks"]
        )
        onboard(self._store, files, self._run, self._resolver())

    def merge_employees(self) -> None:
        """Load the HR delivery incrementally."""
        loading.merge_employees(
            self._store, self._inputs.as_delivered("hr_rows"), self._run.at
        )

    def drop_leavers(self) -> None:
        """Erase stored employees whom the HR delivery no longer lists. Use it before loading."""
        personal_data.drop_leavers(self._store, self._inputs.as_delivered("hr_rows"))

    def publish_report(self) -> None:
        """Publish a stored run's report anew, under the present time."""
        require_table_quality(self._store, self._run)
        folder = self._outputs.reports
        file_format = self.options.report_format
        publishing.publish_report(self._store, self._run, folder, file_format)

    def record_runs(self) -> None:
        """Log the runs that have rewards but no log row, or with --run-id only that one."""
        given = self.options
        outcome = Outcome(given.status, given.score, given.duration, given.details)
        runs.record(self._store, self._run, self._outputs.audit, outcome, given.run_id)

    def publish_tiers(self) -> None:
        """Publish the analysts' and the managers' datasets."""
        publishing.publish_tiers(self._store, self._run, self._outputs.tiers, _salt())

    def export(self) -> None:
        """Answer access requests with a CSV export."""
        requests = self._inputs["privacy_requests"]
        folder = self._outputs.exports
        personal_data.export(self._store, requests, folder, self._run.file_stamp)

    def rectify(self) -> None:
        """Apply rectification requests and check commutes again."""
        requests = self._inputs["privacy_requests"]
        personal_data.rectify(self._store, requests, self._run.policy, self._resolver())

    def erase(self) -> None:
        """Carry out erasure requests."""
        people = privacy.get_requester_ids(self._inputs["privacy_requests"], "erase")
        personal_data.erase(self._store, people)

    def erase_everywhere(self) -> None:
        """Erase, publish the tiers and a run's report anew, and list folders that keep a trace."""
        people = privacy.get_requester_ids(self._inputs["privacy_requests"], "erase")
        traces = erase_everywhere(
            self._store, people, self._run, *self._publishing
        ).collect()
        if traces:
            print(*sorted(trace.path for trace in traces), sep="\n")
            raise TracesRemain(
                f"{len(traces)} folders of earlier runs must still be expired"
            )

    def purge(self) -> None:
        """Remove run log rows that are older than the retention period."""
        runs.purge(self._store, self._run.at, self.options.years)

    def reset(self) -> None:
        """Empty the rewards and the run log."""
        runs.reset_results(self._store)

    def superseded(self) -> None:
        """List the folders of the store, and of --output, that are no longer read."""
        retired = self._outputs.leftovers(self.spark) if self.options.output else []
        print(*self._store.superseded(), *retired, sep="\n")

    def pull(self) -> None:
        """Copy the tables of a relational database into the store."""
        database.pull(self._database(), self._store)

    def push(self) -> None:
        """Replace the tables of a relational database with the store's."""
        database.push(self._store, self._database())

    def stream(self) -> None:
        """Run a streaming job until it has caught up or, with --interval, until it is stopped."""
        table, start = _STREAMS[self.options.name]
        if start in (employees.congratulate, employees.track_progress):
            start = partial(start, policy=self._run.policy)
        rows = self._inputs.stream(table, self.options.files_per_batch)
        start(rows, self._store, self.options.interval).awaitTermination()

    def query(self) -> None:
        """Show a ready-made query's first rows, or save its result as Parquet."""
        result = QUERIES[self.options.name](self.spark, self.options.inputs)
        if self.options.save:
            result.write.parquet(self.options.save)
        else:
            result.show()

    @cached_property
    def _run(self) -> Run:
        given = vars(self.options)
        policy = Policy(**{each.name: given[each.name] for each in fields(Policy)})
        at = self.options.at or datetime.now().replace(microsecond=0)
        return (
            Run(given["run_id"], at, policy)
            if given["run_id"]
            else Run.starting(at, policy)
        )

    @cached_property
    def _inputs(self) -> Tables:
        return Tables(self.spark, self.options.inputs)

    @cached_property
    def _store(self) -> Store:
        options, adopted = self.options, {}
        for folder, names in (
            (options.inputs, LOOKUP_TABLES),
            (options.adopt, TABLE_KEYS),
        ):
            if folder:
                tables = Tables(self.spark, folder)
                adopted |= tables.pick(*filter(tables.holds, names))
        return Store(self.spark, options.store, adopted)

    @property
    def _outputs(self) -> Outputs:
        return Outputs(self.options.output)

    @property
    def _publishing(self) -> tuple[Outputs, str, str]:
        return self._outputs, self.options.report_format, _salt()

    def _job(self) -> NightlyJob:
        return NightlyJob(
            self._inputs,
            self._store,
            self.options.output,
            self._run,
            workbook_folder=self.options.workbooks,
            resolver=self._resolver(),
            sender=self.options.send_with,
            report_format=self.options.report_format,
            forgets_leavers=self.options.forget_leavers,
            duration_seconds=self.options.duration,
        )

    def _resolver(self) -> Resolver | None:
        return (
            make_service_resolver(self.options.geocode_with)
            if self.options.geocode_with
            else None
        )

    def _database(self) -> Database:
        variables = {"user": "MOVEMERIT_DB_USER", "password": "MOVEMERIT_DB_PASSWORD"}
        login = {
            key: os.environ[name]
            for key, name in variables.items()
            if name in os.environ
        }
        return Database(self.spark, self.options.url, login, dict(self.options.table))


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser("movemerit", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, *required: str) -> Callable:
        name = method.__name__.replace("_", "-")
        each = commands.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        each.set_defaults(command=method)
        _add_shared_options(each, required)
        return each.add_argument

    folders = ("inputs", "store", "output")
    command(Commands.run, *folders)("--stop-after", choices=STAGES, default=STAGES[-1])
    command(Commands.stage, *folders, "run-id")("name", choices=STAGES)
    command(Commands.reprocess, "inputs", "store", "run-id")
    command(Commands.publish_report, *folders, "run-id")
    option = command(Commands.reconcile, *folders, "run-id")
    option("--repair", action="store_true", help="first bring them up to date")
    option = command(Commands.record_runs, "store", "output")
    option("--status", default=STATUS_FINISHED)
    option("--score", type=int)
    option("--details", type=json.loads, metavar="JSON")
    command(Commands.onboard, "inputs", "store")
    command(Commands.merge_employees, "inputs", "store")
    command(Commands.drop_leavers, "inputs", "store")
    command(Commands.publish_tiers, *folders)
    command(Commands.export, *folders)
    command(Commands.rectify, "inputs", "store")
    command(Commands.erase, "inputs", "store")
    command(Commands.erase_everywhere, *folders, "run-id")
    command(Commands.purge, "store")("--years", type=int, default=3)
    command(Commands.reset, "store")
    command(Commands.superseded, "store")
    for method in (Commands.pull, Commands.push):
        option = command(method, "store")
        option("url", help="the database's JDBC URL")
        pair = partial(str.split, sep="=")
        option("--table", action="append", default=[], type=pair, metavar="OURS=THEIRS")
    option = command(Commands.stream, "inputs", "store")
    option("name", choices=_STREAMS)
    option("--interval", help='time between batches, such as "1 minute"')
    option("--files-per-batch", type=int)
    option = command(Commands.query, "inputs")
    option("name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s")
    option("--save", metavar="FOLDER")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("movemerit").setLevel(logging.INFO)
    try:
        options.command(Commands(spark or build_session(), options))
    except RunBlocked as blocked:
        log.error("blocked: %s", blocked)
        return EXIT_BLOCKED
    except (reconciling.OutputsDisagree, TracesRemain) as unsettled:
        log.error("%s", unsettled)
        return EXIT_UNSETTLED
    return 0


def _salt() -> str:
    return os.environ.get("MOVEMERIT_SALT", "")


def _add_shared_options(
    parser: argparse.ArgumentParser, required: Sequence[str]
) -> None:
    places = {
        "inputs": "the folder of delivered tables and lookup tables",
        "store": "the folder of the tables that the jobs maintain",
        "output": "the folder for reports, audit records and exports",
        "adopt": "a folder of existing tables that the store starts from",
        "workbooks": "a folder of .xlsx files that replaces hr_rows and sport_rows",
        "run-id": "the run's name; by default its start time",
    }
    for name, meaning in places.items():
        parser.add_argument(f"--{name}", required=name in required, help=meaning)
    parser.add_argument(
        "--at", type=datetime.fromisoformat, help="the present; by default now"
    )
    parser.add_argument(
        "--duration", type=float, help="seconds to log; by default as measured"
    )
    parser.add_argument(
        "--report-format", choices=("parquet", "csv"), default="parquet"
    )
    parser.add_argument(
        "--forget-leavers", action="store_true", help="erase their earlier rewards"
    )
    for name in ("--send-with", "--geocode-with"):
        parser.add_argument(name, type=resolve_name, metavar="MODULE:FUNCTION")

    policy = parser.add_argument_group("policy")
    kinds = {
        "office": lambda text: tuple(map(float, text.split(","))),
        "trailing_months": int,
    }
    for each in fields(Policy):
        policy.add_argument(
            f"--{each.name.replace('_', '-')}",
            type=kinds.get(each.name, type(each.default)),
            default=each.default,
            help="default: %(default)s",
        )
