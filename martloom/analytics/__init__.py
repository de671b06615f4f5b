"""Analytics on top of the marts: buyers, campaigns, attribution and dashboard metrics."""
