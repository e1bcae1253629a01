"""Query plans: each function reads the input tables under a folder and returns
the DataFrame of one report or table (:mod:`shoppulse.plans.catalog`), builds
dashboard reports (:mod:`shoppulse.plans.reports`) or writes result tables
(:mod:`shoppulse.plans.jobs`). Reference SQL for the tests lives in
:mod:`shoppulse.plans.sql`."""
