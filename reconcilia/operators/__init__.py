"""DataFrame operators shared by the audits."""
