"""Where one environment's tables live under a pipeline root folder."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Paths and table names of one environment.

    Landing files are shared by every environment; bronze, its checkpoint,
    the history and the reports are the environment's own.
    """

    root: str
    env: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def bronze(self) -> str:
        return f"{self.root}/{self.env}/bronze/raw_requests"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/{self.env}/checkpoints/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/{self.env}/silver/requests_scd"

    def gold(self, report: str) -> str:
        return f"{self.root}/{self.env}/gold/{report}"

    @property
    def bronze_table(self) -> str:
        return f"{self.env}_bronze.raw_requests"

    @property
    def silver_table(self) -> str:
        return f"{self.env}_silver.requests_scd"

    def gold_table(self, report: str) -> str:
        return f"{self.env}_gold.{report}"
