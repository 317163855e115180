"""Root-cause analyses that supplement the reports and take the same arguments."""
