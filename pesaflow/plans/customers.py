"""Customer jobs: the subscriber base and what it pays, and money received from abroad."""

from __future__ import annotations

from pesaflow.operators import adoption, remittances
from pesaflow.plans.payments import staged
from pesaflow.sources.tables import read_table


def monthly_subscriber_value(spark, base):
    return adoption.monthly_subscriber_value(read_table(spark, base, "customer_records"), staged(spark, base))


def remittance_corridors(spark, base):
    return remittances.remittance_corridors(read_table(spark, base, "customer_records"))
