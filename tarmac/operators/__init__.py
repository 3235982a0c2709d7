"""DataFrame -> DataFrame analyses of flight legs."""
