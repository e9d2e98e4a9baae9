"""Jobs over a folder of tables. Each public function takes (spark, folder) and
returns a DataFrame; options are keyword arguments with the study's defaults."""
