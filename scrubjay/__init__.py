"""scrubjay: Spark jobs that turn messy operational tables into analysis-ready data.

The library has two batch pipelines built from small DataFrame operators:

* the learner pipeline cleans five raw tables (accounts, profiles,
  applications, cohorts, opportunities) into typed staging tables and joins
  them into one wide ``master_table``;
* the campaign pipeline cleans an ad-platform report, removes duplicate rows
  and loads it into ``marketing_campaigns_table``.

On top of those sit data-quality reports, dashboard metrics and streaming
variants.  Everything runs on built-in Spark SQL expressions.
"""

from scrubjay.errors import ValidationError

__all__ = ["ValidationError"]
