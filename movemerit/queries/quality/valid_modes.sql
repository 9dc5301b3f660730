SELECT unnest(['Marche/running', 'Vélo/Trottinette/Autres', 'véhicule thermique/électrique',
               'Transports en commun']) AS valid_mode
