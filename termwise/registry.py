"""Registry of batch jobs and streaming sinks, keyed by name."""

from __future__ import annotations

import inspect

from termwise.abuse import jobs as abuse
from termwise.marts import jobs as marts
from termwise.models import jobs as models
from termwise.oversight import jobs as oversight
from termwise.plans import jobs as plans
from termwise.predictions import jobs as predictions
from termwise.quality import jobs as quality
from termwise.streaming.attribution import UserAttribution
from termwise.streaming.billing import EndOfDay, Purchases, SubscriptionState
from termwise.streaming.events import HourlyFunnel, StagedEvents
from termwise.streaming.trials import TrialVelocity

# Every public function in a `jobs` module takes a SparkSession and a feed source, and returns a DataFrame.
JOBS = {
    name: job
    for module in (models, plans, quality, marts, abuse, predictions, oversight)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

SINKS = {
    sink.name: sink
    for sink in (
        StagedEvents,
        HourlyFunnel,
        Purchases,
        SubscriptionState,
        EndOfDay,
        UserAttribution,
        TrialVelocity,
    )
}
