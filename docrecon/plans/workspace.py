"""Where a deployment keeps its tables: one root folder on shared storage."""

from __future__ import annotations

from dataclasses import dataclass

from docrecon.sources.fs import join


@dataclass(frozen=True)
class Workspace:
    root: str

    def table(self, name: str) -> str:
        return join(self.root, name)

    @property
    def intake(self) -> str:
        """Data folders of every document with its text or error; bronze and the error table name their shares."""
        return self.table("intake")

    @property
    def bronze(self) -> str:
        """Readable documents."""
        return self.table("bronze")

    @property
    def errors(self) -> str:
        """Documents whose text could not be extracted."""
        return self.table("errors")

    @property
    def silver(self) -> str:
        return self.table("silver")

    @property
    def gold(self) -> str:
        return self.table("gold")

    @property
    def seen_keys(self) -> str:
        """Content keys of all streamed claims."""
        return self.table("seen_keys")

    @property
    def overrides(self) -> str:
        return self.table("overrides")

    @property
    def policies(self) -> str:
        return self.table("policies")

    @property
    def policy_refusals(self) -> str:
        return self.table("policy_refusals")

    @property
    def landing(self) -> str:
        return self.table("landing")

    @property
    def review(self) -> str:
        return self.table("review")

    @property
    def archive(self) -> str:
        return self.table("archive")

    @property
    def routing_log(self) -> str:
        return self.table("routing_log")

    def checkpoint(self, query: str) -> str:
        return join(self.table("_checkpoints"), query)
