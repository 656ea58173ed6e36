"""Bank loan analytics: volumes, repayment by gender and district, clients and their cards."""
