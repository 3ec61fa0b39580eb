"""ringlist: daily outreach lists for a telesales team, built as Spark DataFrame jobs.

The package turns account activity and call history into two daily call lists:

* a Tier A list of high-value accounts that went quiet three to seven days ago, and
* a Non-A list, filled band by band up to the day's capacity and dealt evenly among
  the available callers according to a weighted source mix.

Every step is a ``DataFrame -> DataFrame`` function, so a whole run is one lazy plan
that Catalyst optimises; nothing is collected to the Spark driver.

Sub-packages:

``functions``  column expressions (phones, flags, dates, status words)
``sources``    table readers, history tables and list sinks
``operators``  pools, ranking, suppression, assignment, layouts, checks
``plans``      end-to-end jobs and named queries over a folder of input tables
``streaming``  Structured Streaming jobs for redemptions and call outcomes
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
