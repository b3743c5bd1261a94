"""Jobs over the vehicle data: warehouse build, load, reports, analytics, change feed."""
