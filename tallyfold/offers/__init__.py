"""Job offer analytics: parse saved job board pages and estimate data team costs by location."""
