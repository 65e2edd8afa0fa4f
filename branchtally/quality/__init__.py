"""Data quality audits of the values cleaning changes, the records it drops and the sales excluded from reports."""
