"""Models that train on historical records and score newer ones."""

from silverpay.predictions.bill_hold import bill_hold_model
from silverpay.predictions.bill_rate import bill_rate_model
from silverpay.predictions.facility_hours import facility_hours_forecast
from silverpay.predictions.payment_category import payment_category_model

__all__ = [
    "bill_hold_model",
    "bill_rate_model",
    "facility_hours_forecast",
    "payment_category_model",
]
