"""Machine learning models trained on the retail vault.

Members with identical features are pre-aggregated before fitting, so the vault is scanned once
and optimizer iterations read only the aggregated rows.
"""
