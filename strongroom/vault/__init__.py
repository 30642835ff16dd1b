"""Load, read, audit and maintain a Data Vault for any declared model."""
