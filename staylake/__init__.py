"""staylake: hotel-booking analytics as Spark jobs.

Raw landing tables (hotels, rooms, customers, bookings, payments) are landed in
Bronze, cleaned into typed Silver tables, summarised into Gold KPI tables, and
used to train, evaluate and apply a booking-price model. Every step is a
DataFrame plan, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
