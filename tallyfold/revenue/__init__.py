"""Revenue concentration (Pareto) analysis: how rental revenue is distributed across actors."""
