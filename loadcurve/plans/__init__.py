"""Jobs that wire the operators together: the layered build and the reports."""
