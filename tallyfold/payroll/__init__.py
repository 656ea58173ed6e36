"""Point-in-time pay by gender and department, from salary and department assignment histories."""
