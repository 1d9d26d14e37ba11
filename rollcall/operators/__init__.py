"""The batch completion join and reusable DataFrame operators shared by other jobs."""
