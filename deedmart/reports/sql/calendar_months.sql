select annee, mois, annee_mois, nom_mois, date_key as first_day from @date_dimension where jour_du_mois = 1
