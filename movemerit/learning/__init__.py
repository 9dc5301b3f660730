"""Models trained on full tables. Only their bounded-size parameters are collected to the driver."""
