"""Named queries over a folder of input tables.

Every function here takes a session and a folder holding ``claim_files``,
``policy_register``, ``policy_changes`` and ``audit_decisions`` as Parquet, and
returns a DataFrame. Queries that commit layers (bronze, silver, gold, policy
versions, JSON or CSV copies) write them below the session's shared checkpoint
folder, in a place fixed by the query and the input folder. A rerun replaces its own
tables, and the result of the run before stays readable.

Reports parse the documents once into a narrow table of claims and compute the
verdict columns they need from it. Only jobs whose result is a layer write layers.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docrecon import tables
from docrecon.functions import fields as fl
from docrecon.functions.text import normalize_name, normalize_reference
from docrecon.operators import audit, dedup, findings, history, ingest, policies, reports
from docrecon.operators import reconcile as rc
from docrecon.operators.silver import preset_differences as _preset_differences
from docrecon.operators.silver import raw_fields, silver_claims as _silver_claims
from docrecon.plans import batch, migration, publish
from docrecon.plans.policy_job import policy_upsert_job as _policy_upsert_job
from docrecon.plans.waves import reconcile_with_policy_updates as _waves
from docrecon.plans.workspace import Workspace
from docrecon.schemas import GOLD, INGEST_ERRORS, POLICY_COLUMNS, SILVER, columns
from docrecon.session import work_root
from docrecon.sources.documents import documents_from_listing
from docrecon.sources.layers import read_layer_json, read_table, write_table
from docrecon.sources.layers import write_layer_json as write_layer_json_file
from docrecon.sources.policies_csv import ensure_seeded, read_policies_csv, version_path, write_policy_version

SEEN_KEYS_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
AUDIT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- building blocks

def workspace(spark: SparkSession, job: str, folder: str) -> Workspace:
    """The folder a job writes its tables to, fixed by job name and input folder."""
    return Workspace(work_root(spark, job, folder))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the input file listing."""
    return documents_from_listing(tables.claim_files(spark, folder))


def bronze_inline(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows computed in the plan, without committing them."""
    return ingest.bronze_records(ingest.extract_text(documents(spark, folder)))


def silver_inline(spark: SparkSession, folder: str, grammar: fl.Grammar = fl.APP) -> DataFrame:
    """Silver rows computed in the plan, without committing them."""
    return _silver_claims(bronze_inline(spark, folder), grammar)


def parsed_claims(spark: SparkSession, folder: str, job: str, reasons: bool = False) -> DataFrame:
    """The claims of all readable documents, parsed once and read back from a narrow table.

    Document text is not written, and the free-text reasons only if a report shows them.
    """
    schema = T.StructType([f for f in SILVER.fields if reasons or f.name != "claim_reason"])
    target = workspace(spark, job, folder).table("claims")
    write_table(silver_inline(spark, folder).select(*columns(schema)), target)
    return read_table(spark, target, schema)


def committed(spark: SparkSession, folder: str, job: str, as_of: dt.datetime | None = None) -> batch.Layers:
    """Run the batch job for ``job`` and return its committed layers."""
    return batch.claims_batch_run(spark, documents(spark, folder), tables.policy_register(spark, folder),
                                  workspace(spark, job, folder), as_of=as_of)


def gold_of(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Committed gold of a fresh batch run for ``job``."""
    return committed(spark, folder, job).gold


def verdicts_of(spark: SparkSession, folder: str, job: str, reasons: bool = False,
                as_of: dt.datetime | None = None) -> DataFrame:
    """The gold columns of every claim for a report, computed from a narrow table of parsed claims."""
    return rc.reconcile_claims(parsed_claims(spark, folder, job, reasons), policies_of(spark, folder), as_of=as_of)


def current_of(spark: SparkSession, folder: str, job: str, reasons: bool = False) -> DataFrame:
    """The verdicts with the latest auditor decisions applied."""
    return audit.current_gold(verdicts_of(spark, folder, job, reasons),
                              audit.latest_decisions(tables.audit_decisions(spark, folder)))


def policies_of(spark: SparkSession, folder: str) -> DataFrame:
    """One policy per normalised reference, from the register."""
    return policies.one_policy_per_key(tables.policy_register(spark, folder))


# ---------------------------------------------------------------- intake and bronze

def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the intake listing: ``*.pdf`` names, not hidden, not empty."""
    return documents(spark, folder)


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded text of every document, or the reason it could not be decoded."""
    return ingest.extract_text(documents(spark, folder)).select("path", "raw_text", "extract_error")


def bronze_records(spark: SparkSession, folder: str) -> DataFrame:
    """Commit the bronze layer (text of readable documents, bytes dropped) and return it."""
    return batch.write_bronze(spark, documents(spark, folder), workspace(spark, "bronze_records", folder))


def ingest_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents whose text could not be extracted to a table and return it."""
    target = workspace(spark, "ingest_errors", folder).table("errors")
    write_table(ingest.ingest_errors(ingest.extract_text(documents(spark, folder))), target)
    return read_table(spark, target, INGEST_ERRORS)


def intake_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: files, documents, readable and unreadable documents, skipped files."""
    return ingest.intake_by_day(tables.claim_files(spark, folder))


# ---------------------------------------------------------------- fields and silver

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    """The five field values as written, per readable document."""
    return raw_fields(bronze_inline(spark, folder))


def extract_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Policy reference exactly as written on each readable form."""
    return _raw(spark, folder).select("path", "reference_raw")


def extract_claimant(spark: SparkSession, folder: str) -> DataFrame:
    """Claimant name as written on each readable form."""
    return _raw(spark, folder).select("path", "claimant_raw")


def extract_date(spark: SparkSession, folder: str) -> DataFrame:
    """Claim date text of each readable form, unparsed."""
    return _raw(spark, folder).select("path", "claim_date")


def extract_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed amount text of each readable form."""
    return _raw(spark, folder).select("path", "amount_raw")


def extract_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text claim reason of each readable form."""
    return _raw(spark, folder).select("path", "claim_reason")


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison forms of the reference (upper case) and the claimant name (lower case)."""
    return _raw(spark, folder).select("path", normalize_reference(F.col("reference_raw")).alias("reference_no"),
                                      normalize_name(F.col("claimant_raw")).alias("claimant_key"))


def title_case(spark: SparkSession, folder: str) -> DataFrame:
    """Claimant names capitalised as silver stores them."""
    return silver_inline(spark, folder).select("path", "claimant_name")


def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed amounts as exact two-place decimals."""
    return silver_inline(spark, folder).select("path", "claim_amount")


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Content key of each readable form."""
    return silver_inline(spark, folder).select("path", "surrogate_key")


def silver_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Commit bronze and silver and return the typed claim rows."""
    ws = workspace(spark, "silver_claims", folder)
    bronze = batch.write_bronze(spark, documents(spark, folder), ws)
    return batch.write_silver(spark, bronze, ws)


def silver_claims_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows parsed with the older notebook grammar."""
    return silver_inline(spark, folder, fl.NOTEBOOK)


def preset_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Forms the two field grammars read differently, to judge a switch of grammar."""
    return _preset_differences(bronze_inline(spark, folder))


# ---------------------------------------------------------------- duplicates

def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's duplicate flag: every submission after the first of its content key."""
    silver = parsed_claims(spark, folder, "flag_duplicates")
    return dedup.flag_duplicates(silver).select("path", "surrogate_key", "is_duplicate")


def flag_seen_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Claims after the cutoff, flagged when their key already occurs before it."""
    silver = parsed_claims(spark, folder, "flag_seen_keys")
    before = F.col("ingested_time") < F.lit(SEEN_KEYS_CUTOFF).cast("timestamp")
    return (dedup.flag_seen_keys(silver.where(~before), silver.where(before))
            .select("path", "surrogate_key", "seen_before"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Content keys submitted more than once, with the original and the time span."""
    return dedup.duplicate_groups(parsed_claims(spark, folder, "duplicate_groups"))


def resubmission_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Every resubmission with its original, the delay in seconds and its copy number."""
    return dedup.resubmission_lag(parsed_claims(spark, folder, "resubmission_lag"))


# ---------------------------------------------------------------- policies

def one_policy_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The policy register reduced to the first line of every normalised reference."""
    return policies_of(spark, folder)


def register_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """References on several register lines and how many versions they have."""
    return policies.register_conflicts(tables.policy_register(spark, folder))


def validate_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Policy change requests normalised, defaulted and marked valid or refused."""
    return policies.validate_policies(tables.policy_changes(spark, folder))


def upsert_policies(spark: SparkSession, folder: str) -> DataFrame:
    """The register after applying every valid change (latest change per key wins)."""
    return policies.upsert_policies(policies_of(spark, folder),
                                    policies.validate_policies(tables.policy_changes(spark, folder)))


def policy_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the policy maintenance job and return the new register version."""
    result = _policy_upsert_job(spark, tables.policy_register(spark, folder), tables.policy_changes(spark, folder),
                                workspace(spark, "policy_upsert_job", folder))
    return result.policies


def write_policies_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current policies as CSV version 2, after the seed policies, and read it back."""
    root = workspace(spark, "write_policies_csv", folder).policies
    ensure_seeded(spark, root)
    version = write_policy_version(policies_of(spark, folder).select(*POLICY_COLUMNS), root, 2)
    return read_policies_csv(spark, version_path(root, version))


def lookup_policies(spark: SparkSession, folder: str) -> DataFrame:
    """The policy found for every distinct reference that claims cite."""
    return policies.lookup_policies(parsed_claims(spark, folder, "lookup_policies"), policies_of(spark, folder))


# ---------------------------------------------------------------- reconciliation (per silver row)

def join_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim with the fields of its policy, or nulls when none matches."""
    return rc.join_policies(parsed_claims(spark, folder, "join_policies"), policies_of(spark, folder)).select(
        "path", "reference_no", *rc.POLICY_FIELDS)


def side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Claim fields next to the matched policy's holder, type, status and limit."""
    return verdicts_of(spark, folder, "side_by_side", reasons=True).select(
        "path", "surrogate_key", "reference_no", "claimant_name", "claim_amount", "claim_date", "claim_reason",
        "policyholder_db", "policy_type_db", "policy_status_db", "coverage_limit_db")


def validation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The four reconciliation checks and the amount over or under the limit."""
    return verdicts_of(spark, folder, "validation_flags").select("path", "is_policy_found", "is_name_matched", "is_policy_active",
                                             "is_limit_exceeded", "amount_difference")


def claim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status of the first reconciliation rule that fires, per claim."""
    return verdicts_of(spark, folder, "claim_status").select("path", "claim_status")


def rejection_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed explanation of the deciding rule, per claim."""
    return verdicts_of(spark, folder, "rejection_reason").select("path", "rejection_reason")


def reason_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Filled-in explanation of the deciding rule, per claim."""
    return verdicts_of(spark, folder, "reason_detail").select("path", "reason_detail")


def outcome_class(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's status collapsed to approved, duplicate or rejected."""
    return verdicts_of(spark, folder, "outcome_class").select("path", "claim_status", "outcome")


# ---------------------------------------------------------------- verdicts and reports

def reconcile_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch intake and return the committed gold verdicts."""
    return gold_of(spark, folder, "reconcile_claims")


def claims_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run bronze, silver and gold as one batch job and return gold."""
    return gold_of(spark, folder, "claims_batch_run")


def publish_claim_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all layers as named Parquet and ORC tables and sum up each, read by its name."""
    layers, ws = committed(spark, folder, "publish_claim_tables"), workspace(spark, "publish_claim_tables", folder)
    summaries = []
    for table_format in ("parquet", "orc"):
        root = ws.table(f"published_{table_format}")
        namespace = f"claims_{table_format}_{hashlib.sha256(root.encode()).hexdigest()[:32]}"
        publish.publish_layers(spark, layers, namespace, root, table_format)
        summaries.append(publish.table_summary(spark, namespace, table_format))
    return summaries[0].unionByName(summaries[1])


def process_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One processing receipt per document: success or the failure message."""
    layers = committed(spark, folder, "process_documents")
    return batch.processing_receipts(documents(spark, folder), layers)


def claim_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many submitted claims end in each status."""
    return reports.status_counts(verdicts_of(spark, folder, "claim_status_counts"))


def duplicate_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source paths of claims flagged as duplicates."""
    return reports.duplicate_paths(verdicts_of(spark, folder, "duplicate_paths"))


def audit_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Gold verdicts with claimant and policy side by side, newest first."""
    return reports.audit_listing(verdicts_of(spark, folder, "audit_listing"))


def coverage_exceeded_report(spark: SparkSession, folder: str) -> DataFrame:
    """Claims rejected for exceeding their limit, largest excess first."""
    return reports.coverage_exceeded_report(verdicts_of(spark, folder, "coverage_exceeded_report"))


def claimant_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Claims rejected for a claimant who is not the policyholder."""
    return reports.claimant_mismatch_report(verdicts_of(spark, folder, "claimant_mismatch_report"))


def status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per landing day and status."""
    return reports.status_by_day(verdicts_of(spark, folder, "status_by_day"))


def outcome_by_policy_type(spark: SparkSession, folder: str) -> DataFrame:
    """Claim outcomes per type of the matched policy."""
    return reports.outcome_by_policy_type(verdicts_of(spark, folder, "outcome_by_policy_type"))


def policy_claim_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cited reference: claims, verdict counts and approved money."""
    return reports.policy_claim_summary(verdicts_of(spark, folder, "policy_claim_summary"))


def unmatched_references(spark: SparkSession, folder: str) -> DataFrame:
    """References that match no policy, with counts and first and last times."""
    return reports.unmatched_references(verdicts_of(spark, folder, "unmatched_references"))


def format_money(spark: SparkSession, folder: str) -> DataFrame:
    """Claim amounts and differences as dollar text."""
    return reports.money_texts(verdicts_of(spark, folder, "format_money"))


def claim_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Short key and file-and-time label of every claim."""
    return reports.claim_labels(verdicts_of(spark, folder, "claim_labels"))


def audit_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and processing instants of every claim, reproducible with a fixed instant."""
    return reports.audit_timestamps(verdicts_of(spark, folder, "audit_timestamps", as_of=AUDIT_AS_OF))


def trace_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every gold verdict traced to its silver and bronze records."""
    layers = committed(spark, folder, "trace_lineage")
    return reports.trace_lineage(layers.gold, layers.silver, layers.bronze)


def write_layer_json(spark: SparkSession, folder: str) -> DataFrame:
    """Gold written as JSON Lines and read back with the declared schema."""
    target = workspace(spark, "write_layer_json", folder).table("gold_json")
    write_layer_json_file(gold_of(spark, folder, "write_layer_json"), target)
    return read_layer_json(spark, target, GOLD)


def reconcile_with_policy_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile in two waves with a policy upsert in between."""
    ws = workspace(spark, "reconcile_with_policy_updates", folder)
    bronze = batch.write_bronze(spark, documents(spark, folder), ws)
    silver = batch.write_silver(spark, bronze, ws)
    return _waves(spark, silver, tables.policy_register(spark, folder), tables.policy_changes(spark, folder), ws)


# ---------------------------------------------------------------- auditor decisions

def latest_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The auditor decision in force for every decided claim file."""
    return audit.latest_decisions(tables.audit_decisions(spark, folder))


def decision_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Claims decided more than once, and whether the last decision reversed the first."""
    return audit.decision_reversals(tables.audit_decisions(spark, folder))


def auditor_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions, outcomes and turnaround per auditor."""
    return audit.auditor_workload(tables.audit_decisions(spark, folder), tables.claim_files(spark, folder))


def current_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold with the latest auditor decision applied: the view reports read."""
    return current_of(spark, folder, "current_gold", reasons=True)


def apply_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """The decided gold rows with the auditor's status, reason and stamp."""
    gold = verdicts_of(spark, folder, "apply_overrides")
    return audit.apply_overrides(gold, audit.latest_decisions(tables.audit_decisions(spark, folder)))


def unknown_override_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions whose claim file has no gold row."""
    gold = verdicts_of(spark, folder, "unknown_override_targets")
    return audit.unknown_override_targets(audit.latest_decisions(tables.audit_decisions(spark, folder)), gold)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per current status, after auditor decisions."""
    return reports.status_counts(current_of(spark, folder, "status_summary"))


def claim_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers of the audit dashboard."""
    return reports.claim_kpis(current_of(spark, folder, "claim_kpis"))


def approval_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Approved share of current claims, as a truncated whole percent."""
    return reports.approval_rate(current_of(spark, folder, "approval_rate"))


def claims_report(spark: SparkSession, folder: str) -> DataFrame:
    """Display report of current claims with short keys, money text and fills."""
    return reports.claims_report(current_of(spark, folder, "claims_report"))


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Claims still flagged as duplicates, for the auditor's decision console."""
    return reports.review_queue(current_of(spark, folder, "review_queue", reasons=True))


def verdict_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every status a claim has held: the rules' verdict, then each auditor decision."""
    return history.verdict_history(verdicts_of(spark, folder, "verdict_history"), tables.audit_decisions(spark, folder))


def approved_claims_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Approved claims with faults that no verdict rule stopped."""
    return findings.approved_claims_audit(current_of(spark, folder, "approved_claims_audit"), policies_of(spark, folder))


def altered_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Claims that repeat an earlier one but for a single changed detail."""
    return findings.altered_resubmissions(parsed_claims(spark, folder, "altered_resubmissions", reasons=True))


def migrate_field_grammar(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's status before and after its stored text is parsed with the notebook grammar."""
    committed(spark, folder, "migrate_field_grammar")
    ws = workspace(spark, "migrate_field_grammar", folder)
    return migration.migrate_field_grammar(spark, tables.policy_register(spark, folder), tables.audit_decisions(spark, folder),
                                           ws, Workspace(ws.table("notebook_grammar")))


def cumulative_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Policies whose approved claims together pass the limit, and the claim that did it."""
    current = current_of(spark, folder, "cumulative_coverage")
    approved = workspace(spark, "cumulative_coverage", folder).table("approved")
    write_table(history.approved_claims(current), approved)
    return history.cumulative_coverage(read_table(spark, approved))


def review_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the flagged duplicates that wait for an auditor and the oldest of them."""
    waits = workspace(spark, "review_backlog_by_day", folder).table("waits")
    write_table(history.review_waits(verdicts_of(spark, folder, "review_backlog_by_day"),
                                     tables.audit_decisions(spark, folder)), waits)
    return history.review_backlog_by_day(read_table(spark, waits))


def policy_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose verdict would differ once the requested policy changes are applied."""
    return history.policy_change_impact(parsed_claims(spark, folder, "policy_change_impact"), policies_of(spark, folder),
                                        policies.validate_policies(tables.policy_changes(spark, folder)))
