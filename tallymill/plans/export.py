"""Export the general ledger as text files with a manifest for external auditors."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.amounts import sum_or_zero
from tallymill.functions.keys import listed, surrogate_key
from tallymill.operators.compare import diff_tables
from tallymill.operators.frames import aggregate, cast_decimals_to_double
from tallymill.reports.fiscal import assign_fiscal_year
from tallymill.reports.ledger import general_ledger
from tallymill.reports.publish import LEDGER
from tallymill.session import scratch_path
from tallymill.sources.books import Source, open_books
from tallymill.sources.stores import Folder

MANIFEST = "manifest"

_PACKAGE_KEY = ["source_relation", "company_id", "fiscal_year_name"]

# A readable prefix plus a hash, so that sanitized or truncated package names do not collide.
_FOLDER_NAME_SQL = f"""concat(
    left(regexp_replace(concat_ws('_', {listed(_PACKAGE_KEY)}), '[^A-Za-z0-9_.]+', '-'), 100),
    '_', {surrogate_key(_PACKAGE_KEY)})"""


def export_audit_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the ledger in one package per company and fiscal year, and return the manifest.

    Each package is a directory of JSON Lines files, which distinguish nulls from empty strings and
    preserve line breaks. The manifest is computed by reading the files back, and the export fails
    if it does not match the ledger. The previous export is replaced only after this check passes.

    Every record repeats its column names and labels, so the files are gzipped by default. Setting
    ``compression`` to ``none`` writes uncompressed files that are over ten times larger.
    """
    books = open_books(spark, source, fiscal_calendar=False)
    path = target or scratch_path(spark, "audit-export")
    folder = Folder(path, "json", suffix="", compression=compression)
    lines = assign_fiscal_year(general_ledger(books), books)
    lines = lines.selectExpr("*", f"{_FOLDER_NAME_SQL} AS package")
    with folder.draft(spark) as draft:
        exported_lines = draft.write(
            LEDGER, lines.hint("rebalance", "package"), ["package"]
        )
        manifest = draft.write(MANIFEST, _build_manifest(exported_lines))
        if not diff_tables(manifest, _build_manifest(lines)).isEmpty():
            raise RuntimeError(
                f"the files written for {folder.path} disagree with the ledger"
            )
    return cast_decimals_to_double(draft.published[MANIFEST].drop("package"))


def _build_manifest(lines: DataFrame) -> DataFrame:
    memo_columns = ("journal_entry_memo", "journal_entry_line_memo")
    return aggregate(
        lines,
        ["package", *_PACKAGE_KEY, "ledger_currency_id"],
        line_count="count(*)",
        entry_count="count(DISTINCT journal_entry_id)",
        debit_total=sum_or_zero("ledger_debit_amount"),
        credit_total=sum_or_zero("ledger_credit_amount"),
        memo_characters=" + ".join(
            sum_or_zero(f"length({name})") for name in memo_columns
        ),
    )
