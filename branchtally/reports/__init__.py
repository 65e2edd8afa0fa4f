"""Reports on the fact table: the dashboard's charts and pages, rankings, and customer analyses."""
