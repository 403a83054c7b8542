"""The bank's data model and the business rules shared by loads, reports and streams."""
