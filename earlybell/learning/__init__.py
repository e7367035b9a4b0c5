"""Models and metrics for evaluating the risk score against tracked outcomes."""
