"""The set-based load plan of one batch of reports, as composed DataFrames.

There is no loop over files: a file is a grouping key. One scan of the raw
rows yields every per-file gate; the small verdict table picks the winning
report of each cut-off; a broadcast join keeps only the winners' rows, which
are cleaned, numbered and keyed into the snapshot fact. Every attribute is a
lazy DataFrame, so each query computes only what it needs and Catalyst prunes
the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstock.operators import analytics, cleaning, fact, movements, quality, validation
from coldstock.rules import DEFAULT_RULES, Rules
from coldstock.sources.tables import Landing


class ReportBatch:
    """Gates, verdicts, winners, clean lines and fact of a batch of reports.

    ``attempted``, when given, restricts the batch to those discovered reports
    (``path, source_file``); by default every discovered report is attempted.
    ``verdicts`` and ``buckets``, when given, are already materialised verdicts
    and gate statistics of the same reports, reused instead of computed again.
    """

    def __init__(self, landing: Landing, rules: Rules = DEFAULT_RULES,
                 attempted: DataFrame | None = None, verdicts: DataFrame | None = None,
                 buckets: DataFrame | None = None):
        self.landing = landing
        self.rules = rules
        self._attempted = attempted
        self._verdicts = verdicts
        self._buckets = buckets

    @cached_property
    def discovered(self) -> DataFrame:
        return validation.discover(self.landing.listing, self.rules)

    @cached_property
    def attempted(self) -> DataFrame:
        if self._attempted is None:
            return self.discovered
        return self.discovered.join(self._attempted.select("path"), "path", "left_semi")

    @cached_property
    def rows(self) -> DataFrame:
        """Raw rows of the attempted reports."""
        if self._attempted is None:
            return self.landing.rows
        return self.landing.rows.join(
            self.attempted.select("source_file"), "source_file", "left_semi"
        )

    @cached_property
    def buckets(self) -> DataFrame:
        """Gate statistics per report and bucket of sheet rows."""
        if self._buckets is not None:
            return self._buckets
        return validation.bucket_stats(self.rows, self.rules)

    @cached_property
    def stored(self) -> ReportBatch:
        """This batch with its gate statistics stored, for plans that read them more than once.

        Verdicts, winners and line numbers all derive from them, so the raw rows are scanned
        once to judge the reports and once to clean the winners.
        """
        if self._buckets is not None:
            return self
        return ReportBatch(self.landing, self.rules, self._attempted, self._verdicts, analytics.shared(self.buckets))

    @cached_property
    def stats(self) -> DataFrame:
        return validation.file_stats(self.buckets)

    @cached_property
    def gates(self) -> DataFrame:
        return validation.gate_table(self.attempted, self.stats, self.rules)

    @cached_property
    def verdicts(self) -> DataFrame:
        if self._verdicts is not None:
            return self._verdicts
        return validation.file_verdicts(self.gates)

    @cached_property
    def winners(self) -> DataFrame:
        return validation.winning_reports(self.verdicts)

    @cached_property
    def stamped_rows(self) -> DataFrame:
        """Raw rows of the winning reports, with their report's cut-off."""
        return cleaning.stamp_cutoff(self.rows, self.winners)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_lines(self.stamped_rows, self.rules)

    @cached_property
    def numbered(self) -> DataFrame:
        batch = self.stored
        kept_counts = batch.buckets.join(
            F.broadcast(batch.winners.select("source_file")), "source_file", "left_semi"
        ).select("source_file", "bucket", "filas_con_codigo")
        return fact.number_lines(batch.clean, kept_counts)

    @cached_property
    def lines(self) -> DataFrame:
        """The fact without line numbers and row ids: one shuffle and one scan less."""
        return fact.stock_lines(self.clean, self.rules)

    @cached_property
    def fact(self) -> DataFrame:
        return fact.add_keys(self.numbered, self.rules)

    @cached_property
    def superseded(self) -> DataFrame:
        """Accepted reports whose cut-off another report won, with that report (``ganador``)."""
        return quality.superseded_reports(self.verdicts, self.winners)

    @cached_property
    def corrections(self) -> DataFrame:
        """What each winner changed against the reports that it replaced."""
        superseded = analytics.shared(self.superseded.select("source_file", "ganador", "fecha_corte"))
        both = superseded.select("source_file", "fecha_corte").union(superseded.select("ganador", "fecha_corte"))
        stamped = self.rows.join(both.distinct(), "source_file")
        return movements.report_correction_diff(cleaning.clean_lines(stamped, self.rules), superseded)

    @cached_property
    def negative_scope(self) -> DataFrame:
        """Reports that passed the read, header and date gates."""
        return self.gates.filter(
            F.col("read_error").isNull() & (F.col("faltantes") == "")
            & F.col("fecha_corte").isNotNull()
        ).select("source_file")

    @cached_property
    def negative_findings(self) -> DataFrame:
        return validation.negative_findings(self.rows, self.negative_scope)
